SELECT b.sale_id, b.product_id, h.sale_datetime FROM (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL) b LEFT JOIN sale_headers h USING (sale_id)
