WITH s AS (SELECT DISTINCT sale_id FROM sales_items),
t AS (SELECT s.sale_id, h.sale_datetime AS t FROM s LEFT JOIN sale_headers h USING (sale_id)),
r AS (SELECT MAX(t) AS ref FROM t),
m AS (SELECT sale_id, CAST((year(ref) - year(t)) * 12 + month(ref) - month(t) AS INTEGER) AS months FROM t, r)
SELECT sale_id, months, COALESCE(POWER(0.5, months / 6.0), 1.0) AS weight FROM m
