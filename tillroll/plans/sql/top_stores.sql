WITH s AS (SELECT store_id, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value, COALESCE(SUM(items_count), 0)::BIGINT AS total_items, COUNT(DISTINCT customer_id) AS unique_customers FROM sale_headers GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(total_sales, 2) DESC, store_id NULLS LAST) AS INTEGER) AS rank,
       store_id, total_sales, total_orders, avg_order_value
FROM s ORDER BY rank LIMIT 10
