WITH r AS (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)), cols AS (SELECT unnest(['sale_id','customer_id','items_count','total_amount','hour','month','year']) AS c),
long AS (
  SELECT row_number() OVER () AS rid, * FROM r),
v AS (
  SELECT rid, 'sale_id' AS c, sale_id::DOUBLE AS x FROM long UNION ALL SELECT rid, 'customer_id', customer_id::DOUBLE FROM long
  UNION ALL SELECT rid, 'items_count', items_count::DOUBLE FROM long UNION ALL SELECT rid, 'total_amount', total_amount::DOUBLE FROM long
  UNION ALL SELECT rid, 'hour', hour::DOUBLE FROM long UNION ALL SELECT rid, 'month', month::DOUBLE FROM long
  UNION ALL SELECT rid, 'year', year::DOUBLE FROM long),
p AS (
  SELECT a.c AS col_a, b.c AS col_b, COUNT(*) AS n, COVAR_SAMP(a.x, b.x) AS cv, STDDEV_SAMP(a.x) AS sa, STDDEV_SAMP(b.x) AS sb
  FROM v a JOIN v b ON a.rid = b.rid WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY 1, 2)
SELECT ca.c AS col_a, cb.c AS col_b,
       CASE WHEN p.n >= 2 AND p.sa > 0 AND p.sb > 0 THEN
         CASE WHEN ca.c = cb.c THEN 1.0 ELSE GREATEST(-1.0, LEAST(1.0, p.cv / (p.sa * p.sb))) END END AS r
FROM cols ca CROSS JOIN cols cb LEFT JOIN p ON p.col_a = ca.c AND p.col_b = cb.c
