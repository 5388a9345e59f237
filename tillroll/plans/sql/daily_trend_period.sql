WITH daily AS (SELECT CAST(sale_datetime AS DATE) AS date, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value, COUNT(DISTINCT customer_id) AS total_customers, COALESCE(SUM(items_count), 0)::BIGINT AS total_items FROM sale_headers GROUP BY 1)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       total_sales, total_orders, avg_order_value, total_customers, total_items
FROM daily ORDER BY date
