WITH b AS (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL),
s AS (SELECT product_id AS item, COUNT(*)::DOUBLE AS support FROM b GROUP BY 1),
c AS (SELECT x.product_id AS item, y.product_id AS other, COUNT(*)::DOUBLE AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
sim AS (SELECT c.item, c.other AS neighbor, c.together / (SQRT(si.support) * SQRT(so.support) + 1e-9) AS sim
        FROM c JOIN s si ON si.item = c.item JOIN s so ON so.item = c.other
        WHERE si.support >= 5 AND so.support >= 5), model AS (SELECT item, neighbor, sim, CAST(ROW_NUMBER() OVER (PARTITION BY item ORDER BY ROUND(sim, 9) DESC, neighbor) AS INTEGER) AS rank
          FROM sim QUALIFY rank <= 100), cand AS (SELECT b.sale_id, m.neighbor AS product_id, SUM(m.sim) AS score FROM b JOIN model m ON m.item = b.product_id
           WHERE NOT EXISTS (SELECT 1 FROM b b2 WHERE b2.sale_id = b.sale_id AND b2.product_id = m.neighbor) GROUP BY 1, 2),
recs AS (SELECT sale_id, CAST(ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ROUND(score, 9) DESC, product_id) AS INTEGER) AS rank,
                product_id, score FROM cand QUALIFY rank <= 5)
SELECT r.sale_id, r.rank, r.product_id, COALESCE(p.name, 'Producto #' || r.product_id) AS product_name,
       COALESCE(p.category, 'Sin categoría') AS category
FROM recs r LEFT JOIN products p USING (product_id)
