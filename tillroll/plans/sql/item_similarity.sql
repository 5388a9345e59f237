WITH b AS (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL),
s AS (SELECT product_id AS item, COUNT(*)::DOUBLE AS support FROM b GROUP BY 1),
c AS (SELECT x.product_id AS item, y.product_id AS other, COUNT(*)::DOUBLE AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
sim AS (SELECT c.item, c.other AS neighbor, c.together / (SQRT(si.support) * SQRT(so.support) + 1e-9) AS sim
        FROM c JOIN s si ON si.item = c.item JOIN s so ON so.item = c.other
        WHERE si.support >= 5 AND so.support >= 5)
SELECT item, neighbor, sim FROM sim
