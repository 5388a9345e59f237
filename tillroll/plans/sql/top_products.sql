WITH p AS (
  SELECT product_id, SUM(quantity)::DOUBLE AS total_quantity,
         COALESCE(SUM(quantity::DECIMAL(20,6) * unit_price), 0)::DOUBLE AS total_revenue,
         COUNT(DISTINCT sale_id) AS total_orders
  FROM sales_items WHERE sale_id IN (SELECT sale_id FROM sale_headers)
  GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(total_revenue, 2) DESC, product_id) AS INTEGER) AS rank,
       product_id, total_quantity, total_revenue, total_orders
FROM p ORDER BY rank LIMIT 50
