SELECT p.category, p.subcategory,
       COALESCE(SUM(i.quantity::DECIMAL(20,6) * i.unit_price), 0)::DOUBLE AS total_revenue,
       COALESCE(SUM(i.quantity), 0)::DOUBLE AS total_quantity,
       COUNT(DISTINCT i.sale_id) AS total_orders
FROM sales_items i JOIN products p USING (product_id)
WHERE i.sale_id IN (SELECT sale_id FROM sale_headers)
GROUP BY 1, 2 ORDER BY 3 DESC
