WITH b AS (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS item, y.product_id AS other, COUNT(*) AS together
FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2
