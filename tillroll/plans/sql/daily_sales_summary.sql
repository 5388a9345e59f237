SELECT CAST(sale_datetime AS DATE) AS date,
       COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales,
       COUNT(*) AS total_orders,
       AVG(total_amount)::DOUBLE AS avg_order_value,
       COUNT(DISTINCT customer_id) AS total_customers,
       COALESCE(SUM(items_count), 0)::BIGINT AS total_items
FROM sale_headers GROUP BY 1 ORDER BY 1
