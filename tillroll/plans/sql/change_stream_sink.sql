WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.sales'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
        AND NOT (json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true')),
k AS (SELECT COALESCE(TRY_CAST(json_extract_string(txt, '$.sale_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(txt, '$.sale_id') AS DOUBLE)) AS BIGINT)) AS sale_id, txt, "offset", "partition" FROM o),
kv AS (SELECT sale_id, fl.f, json_extract_string(txt, '$.' || fl.f) AS v, ("offset", "partition") AS ord
       FROM k, (VALUES ('sale_datetime'), ('customer_id'), ('store_id'), ('payment_type'), ('items_count'), ('gross_amount'), ('discount_header'), ('tax'), ('total_amount')) AS fl(f)
       WHERE sale_id IS NOT NULL AND json_exists(txt, '$.' || fl.f)),
r AS (SELECT sale_id,
       bool_or(f = 'sale_datetime') AS set_sale_datetime, arg_max_null(v, ord) FILTER (WHERE f = 'sale_datetime') AS val_sale_datetime,
       bool_or(f = 'customer_id') AS set_customer_id, arg_max_null(v, ord) FILTER (WHERE f = 'customer_id') AS val_customer_id,
       bool_or(f = 'store_id') AS set_store_id, arg_max_null(v, ord) FILTER (WHERE f = 'store_id') AS val_store_id,
       bool_or(f = 'payment_type') AS set_payment_type, arg_max_null(v, ord) FILTER (WHERE f = 'payment_type') AS val_payment_type,
       bool_or(f = 'items_count') AS set_items_count, arg_max_null(v, ord) FILTER (WHERE f = 'items_count') AS val_items_count,
       bool_or(f = 'gross_amount') AS set_gross_amount, arg_max_null(v, ord) FILTER (WHERE f = 'gross_amount') AS val_gross_amount,
       bool_or(f = 'discount_header') AS set_discount_header, arg_max_null(v, ord) FILTER (WHERE f = 'discount_header') AS val_discount_header,
       bool_or(f = 'tax') AS set_tax, arg_max_null(v, ord) FILTER (WHERE f = 'tax') AS val_tax,
       bool_or(f = 'total_amount') AS set_total_amount, arg_max_null(v, ord) FILTER (WHERE f = 'total_amount') AS val_total_amount
      FROM kv GROUP BY sale_id),
ks AS (SELECT sale_id FROM k WHERE sale_id IS NOT NULL GROUP BY sale_id),
r2 AS (SELECT ks.*, r.set_sale_datetime, r.val_sale_datetime, r.set_customer_id, r.val_customer_id, r.set_store_id, r.val_store_id, r.set_payment_type, r.val_payment_type, r.set_items_count, r.val_items_count, r.set_gross_amount, r.val_gross_amount, r.set_discount_header, r.val_discount_header, r.set_tax, r.val_tax, r.set_total_amount, r.val_total_amount FROM ks LEFT JOIN r USING (sale_id))
SELECT COALESCE(s.sale_id, r.sale_id) AS sale_id,
       CASE WHEN r.set_sale_datetime THEN CAST(CASE WHEN regexp_full_match(r.val_sale_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.val_sale_datetime, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) ELSE s.sale_datetime END AS sale_datetime,
       CASE WHEN r.set_customer_id THEN CAST(COALESCE(TRY_CAST(r.val_customer_id AS BIGINT), CAST(trunc(TRY_CAST(r.val_customer_id AS DOUBLE)) AS BIGINT)) AS BIGINT) ELSE s.customer_id END AS customer_id,
       CASE WHEN r.set_store_id THEN CAST(r.val_store_id AS VARCHAR) ELSE s.store_id END AS store_id,
       CASE WHEN r.set_payment_type THEN CAST(r.val_payment_type AS VARCHAR) ELSE s.payment_type END AS payment_type,
       CASE WHEN r.set_items_count THEN CAST(COALESCE(TRY_CAST(r.val_items_count AS BIGINT), CAST(trunc(TRY_CAST(r.val_items_count AS DOUBLE)) AS BIGINT)) AS BIGINT) ELSE s.items_count END AS items_count,
       CASE WHEN r.set_gross_amount THEN CAST(TRY_CAST(r.val_gross_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.gross_amount END AS gross_amount,
       CASE WHEN r.set_discount_header THEN CAST(TRY_CAST(r.val_discount_header AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.discount_header END AS discount_header,
       CASE WHEN r.set_tax THEN CAST(TRY_CAST(r.val_tax AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.tax END AS tax,
       CASE WHEN r.set_total_amount THEN CAST(TRY_CAST(r.val_total_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.total_amount END AS total_amount
FROM (SELECT * EXCLUDE (ingest_seq) FROM sale_headers) s FULL OUTER JOIN r2 r ON s.sale_id = r.sale_id
