SELECT 'daily_sales_summary' AS mart, COUNT(DISTINCT CAST(sale_datetime AS DATE)) + MAX(CASE WHEN sale_datetime IS NULL THEN 1 ELSE 0 END) AS "rows" FROM sale_headers
UNION ALL SELECT 'store_analysis', COUNT(DISTINCT store_id) + MAX(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) FROM sale_headers
UNION ALL SELECT 'top_products', LEAST(50, COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))
          FROM sales_items WHERE sale_id IN (SELECT sale_id FROM sale_headers)
UNION ALL SELECT 'customer_analysis', LEAST(100, COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)) FROM sale_headers
UNION ALL SELECT 'category_analysis', COUNT(*) FROM (
          SELECT DISTINCT p.category, p.subcategory FROM sales_items i JOIN products p USING (product_id)
          WHERE i.sale_id IN (SELECT sale_id FROM sale_headers))
