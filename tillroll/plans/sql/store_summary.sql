WITH p AS (
  SELECT store_id, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(total_amount) AS sales_count,
         AVG(total_amount) AS avg_order_value, COALESCE(SUM(items_count), 0)::BIGINT AS total_items
  FROM (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)) r WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT *, 100 * total_sales / NULLIF(SUM(total_sales) OVER (), 0) AS share_pct FROM p ORDER BY total_sales DESC
