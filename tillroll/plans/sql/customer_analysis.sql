WITH c AS (
  SELECT customer_id, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_spent,
         COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value,
         MIN(sale_datetime) AS first_purchase, MAX(sale_datetime) AS last_purchase,
         COUNT(DISTINCT store_id) AS stores_visited
  FROM sale_headers GROUP BY customer_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(total_spent, 2) DESC, customer_id NULLS LAST) AS INTEGER) AS rank,
       customer_id, total_spent, total_orders, avg_order_value, first_purchase, last_purchase,
       stores_visited
FROM c ORDER BY rank LIMIT 100
