WITH s AS (SELECT store_id, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value, COALESCE(SUM(items_count), 0)::BIGINT AS total_items, COUNT(DISTINCT customer_id) AS unique_customers FROM sale_headers GROUP BY 1)
SELECT 'total_sales' AS metric, store_id, total_sales::DOUBLE AS value FROM s
UNION ALL SELECT 'total_orders', store_id, total_orders::DOUBLE FROM s
UNION ALL SELECT 'avg_order_value', store_id, avg_order_value::DOUBLE FROM s
