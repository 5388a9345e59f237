WITH b0 AS (SELECT DISTINCT sale_id, product_id FROM sales_items WHERE product_id IS NOT NULL),
t AS (SELECT s.sale_id, h.sale_datetime AS t FROM (SELECT DISTINCT sale_id FROM sales_items) s LEFT JOIN sale_headers h USING (sale_id)),
r AS (SELECT MAX(t) AS ref FROM t),
w AS (SELECT sale_id, COALESCE(POWER(0.5, ((year(ref) - year(t)) * 12 + month(ref) - month(t)) / 6.0), 1.0) AS w FROM t, r),
b AS (SELECT b0.*, w.w FROM b0 JOIN w USING (sale_id)),
s AS (SELECT product_id AS item, SUM(w) AS support FROM b GROUP BY 1),
c AS (SELECT x.product_id AS item, y.product_id AS other, SUM(x.w) AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
sim AS (SELECT c.item, c.other AS neighbor, c.together / (SQRT(si.support) * SQRT(so.support) + 1e-9) AS sim
        FROM c JOIN s si ON si.item = c.item JOIN s so ON so.item = c.other
        WHERE si.support >= 5 AND so.support >= 5),
model AS (SELECT item, neighbor, sim, CAST(ROW_NUMBER() OVER (PARTITION BY item ORDER BY ROUND(sim, 9) DESC, neighbor) AS INTEGER) AS rank
          FROM sim QUALIFY rank <= 100)
SELECT item, neighbor, sim, rank FROM model
