SELECT product_id, COUNT(*)::DOUBLE AS support FROM (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL) b GROUP BY product_id
