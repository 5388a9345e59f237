WITH timed AS (
  SELECT DISTINCT sale_id, product_id, date_trunc('month', sale_datetime) AS month FROM sales_items LEFT JOIN sale_headers USING (sale_id)),
newest AS (SELECT max(month) AS month FROM timed),
test AS (SELECT sale_id, product_id FROM timed SEMI JOIN newest USING (month)),
b AS (SELECT DISTINCT sale_id, product_id FROM sales_items ANTI JOIN test USING (sale_id)),
s AS (SELECT product_id AS item, count(*) AS support FROM b GROUP BY 1 HAVING count(*) >= 5),
c AS (SELECT x.product_id AS item, y.product_id AS neighbor, count(*) AS together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
sims AS (SELECT c.item, neighbor, together / (sqrt(si.support) * sqrt(sn.support) + 1e-9) AS sim
         FROM c JOIN s si ON si.item = c.item JOIN s sn ON sn.item = c.neighbor),
model AS (SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY item ORDER BY round(sim, 9) DESC, neighbor) <= 100),
-- Every hidden product with the rest of its basket, scored from scratch.
hidden AS (SELECT sale_id, h.product_id AS hidden, r.product_id AS rest FROM test h JOIN test r USING (sale_id) WHERE h.product_id <> r.product_id),
scored AS (SELECT sale_id, hidden, neighbor, sum(sim) AS score FROM hidden JOIN model ON item = rest GROUP BY ALL),
ranked AS (
  SELECT sale_id, hidden, neighbor, row_number() OVER (PARTITION BY sale_id, hidden ORDER BY round(score, 9) DESC, neighbor) AS rank
  FROM scored ANTI JOIN hidden ON hidden.sale_id = scored.sale_id AND hidden.hidden = scored.hidden AND hidden.rest = scored.neighbor)
SELECT DISTINCT h.sale_id, h.hidden AS product_id, CAST(r.rank AS INTEGER) AS hit_rank
FROM hidden h LEFT JOIN ranked r ON r.sale_id = h.sale_id AND r.hidden = h.hidden AND r.neighbor = h.hidden AND r.rank <= 5
