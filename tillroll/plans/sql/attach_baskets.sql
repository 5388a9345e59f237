WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.sales_items'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
        AND NOT (json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true')),
k AS (SELECT COALESCE(TRY_CAST(json_extract_string(txt, '$.sale_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(txt, '$.sale_id') AS DOUBLE)) AS BIGINT)) AS sale_id,
       COALESCE(TRY_CAST(json_extract_string(txt, '$.line_n') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(txt, '$.line_n') AS DOUBLE)) AS BIGINT)) AS line_n,
       txt, "offset", "partition" FROM o),
kv AS (SELECT sale_id, line_n, fl.f, json_extract_string(txt, '$.' || fl.f) AS v, ("offset", "partition") AS ord
       FROM k, (VALUES ('product_id'), ('quantity'), ('unit_price'), ('gross_amount'), ('line_discount'), ('net_amount')) AS fl(f)
       WHERE sale_id IS NOT NULL AND line_n IS NOT NULL AND json_exists(txt, '$.' || fl.f)),
r AS (SELECT sale_id, line_n,
       bool_or(f = 'product_id') AS set_product_id, arg_max_null(v, ord) FILTER (WHERE f = 'product_id') AS val_product_id,
       bool_or(f = 'quantity') AS set_quantity, arg_max_null(v, ord) FILTER (WHERE f = 'quantity') AS val_quantity,
       bool_or(f = 'unit_price') AS set_unit_price, arg_max_null(v, ord) FILTER (WHERE f = 'unit_price') AS val_unit_price,
       bool_or(f = 'gross_amount') AS set_gross_amount, arg_max_null(v, ord) FILTER (WHERE f = 'gross_amount') AS val_gross_amount,
       bool_or(f = 'line_discount') AS set_line_discount, arg_max_null(v, ord) FILTER (WHERE f = 'line_discount') AS val_line_discount,
       bool_or(f = 'net_amount') AS set_net_amount, arg_max_null(v, ord) FILTER (WHERE f = 'net_amount') AS val_net_amount
      FROM kv GROUP BY sale_id, line_n),
ks AS (SELECT sale_id, line_n FROM k WHERE sale_id IS NOT NULL AND line_n IS NOT NULL GROUP BY sale_id, line_n),
r2 AS (SELECT ks.*, r.set_product_id, r.val_product_id, r.set_quantity, r.val_quantity, r.set_unit_price, r.val_unit_price, r.set_gross_amount, r.val_gross_amount, r.set_line_discount, r.val_line_discount, r.set_net_amount, r.val_net_amount FROM ks LEFT JOIN r USING (sale_id, line_n)),
cur AS (SELECT r.sale_id, r.line_n,
       CASE WHEN r.set_product_id THEN CAST(COALESCE(TRY_CAST(r.val_product_id AS BIGINT), CAST(trunc(TRY_CAST(r.val_product_id AS DOUBLE)) AS BIGINT)) AS BIGINT) END AS product_id,
       CASE WHEN r.set_quantity THEN CAST(TRY_CAST(r.val_quantity AS DOUBLE) AS DOUBLE) END AS quantity,
       CASE WHEN r.set_unit_price THEN CAST(TRY_CAST(r.val_unit_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS unit_price,
       CASE WHEN r.set_gross_amount THEN CAST(TRY_CAST(r.val_gross_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS gross_amount,
       CASE WHEN r.set_line_discount THEN CAST(TRY_CAST(r.val_line_discount AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS line_discount,
       CASE WHEN r.set_net_amount THEN CAST(TRY_CAST(r.val_net_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS net_amount
      FROM r2 r),
ev AS (SELECT DISTINCT sale_id FROM (
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.sales'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'),
f AS (SELECT *,
             TRY_CAST(COALESCE(json_extract_string(txt, '$.sale_id'), json_extract_string(txt, '$.id')) AS DECIMAL(38,6)) AS raw_id,
             COALESCE(json_extract_string(txt, '$.sale_datetime'), json_extract_string(txt, '$.fecha_venta')) AS raw_time,
             json_extract_string(txt, '$.customer_id') AS raw_customer
      FROM o)
SELECT "partition", "offset", CAST(raw_id AS BIGINT) AS sale_id,
       CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(raw_time, '%Y-%m-%d %H:%M:%S') END AS sale_time,
       COALESCE(TRY_CAST(raw_customer AS BIGINT), CAST(trunc(TRY_CAST(raw_customer AS DOUBLE)) AS BIGINT)) AS customer_id,
       "timestamp" AS published
FROM f WHERE raw_id IS NOT NULL AND raw_id = floor(raw_id)
))
SELECT cur.sale_id,
       COALESCE(list(product_id ORDER BY line_n) FILTER (WHERE product_id IS NOT NULL), []) AS basket_products,
       CAST(COUNT(*) AS INTEGER) AS line_count
FROM cur JOIN ev USING (sale_id) GROUP BY cur.sale_id
