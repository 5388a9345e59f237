WITH daily AS (SELECT CAST(sale_datetime AS DATE) AS date, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value, COUNT(DISTINCT customer_id) AS total_customers, COALESCE(SUM(items_count), 0)::BIGINT AS total_items FROM sale_headers GROUP BY 1), q AS (
  SELECT CAST(quarter(date) AS INTEGER) AS quarter, SUM(total_sales) AS total_sales FROM daily WHERE date IS NOT NULL GROUP BY 1)
SELECT quarter, 'Q' || quarter AS quarter_label, total_sales,
       100 * total_sales / NULLIF(SUM(total_sales) OVER (), 0) AS share_pct
FROM q ORDER BY quarter
