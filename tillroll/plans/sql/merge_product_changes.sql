WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.products'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
        AND NOT (json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true')),
k AS (SELECT COALESCE(TRY_CAST(json_extract_string(txt, '$.product_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(txt, '$.product_id') AS DOUBLE)) AS BIGINT)) AS product_id,
       txt, "offset", "partition" FROM o),
kv AS (SELECT product_id, fl.f, json_extract_string(txt, '$.' || fl.f) AS v, ("offset", "partition") AS ord
       FROM k, (VALUES ('name'), ('category'), ('subcategory'), ('unit_price'), ('unit_cost'), ('supplier_code'), ('stock'), ('created_at'), ('active')) AS fl(f)
       WHERE product_id IS NOT NULL AND json_exists(txt, '$.' || fl.f)),
r AS (SELECT product_id,
       bool_or(f = 'name') AS set_name, arg_max_null(v, ord) FILTER (WHERE f = 'name') AS val_name,
       bool_or(f = 'category') AS set_category, arg_max_null(v, ord) FILTER (WHERE f = 'category') AS val_category,
       bool_or(f = 'subcategory') AS set_subcategory, arg_max_null(v, ord) FILTER (WHERE f = 'subcategory') AS val_subcategory,
       bool_or(f = 'unit_price') AS set_unit_price, arg_max_null(v, ord) FILTER (WHERE f = 'unit_price') AS val_unit_price,
       bool_or(f = 'unit_cost') AS set_unit_cost, arg_max_null(v, ord) FILTER (WHERE f = 'unit_cost') AS val_unit_cost,
       bool_or(f = 'supplier_code') AS set_supplier_code, arg_max_null(v, ord) FILTER (WHERE f = 'supplier_code') AS val_supplier_code,
       bool_or(f = 'stock') AS set_stock, arg_max_null(v, ord) FILTER (WHERE f = 'stock') AS val_stock,
       bool_or(f = 'created_at') AS set_created_at, arg_max_null(v, ord) FILTER (WHERE f = 'created_at') AS val_created_at,
       bool_or(f = 'active') AS set_active, arg_max_null(v, ord) FILTER (WHERE f = 'active') AS val_active
      FROM kv GROUP BY product_id),
ks AS (SELECT product_id FROM k WHERE product_id IS NOT NULL GROUP BY product_id),
r2 AS (SELECT ks.*, r.set_name, r.val_name, r.set_category, r.val_category, r.set_subcategory, r.val_subcategory, r.set_unit_price, r.val_unit_price, r.set_unit_cost, r.val_unit_cost, r.set_supplier_code, r.val_supplier_code, r.set_stock, r.val_stock, r.set_created_at, r.val_created_at, r.set_active, r.val_active FROM ks LEFT JOIN r USING (product_id))
SELECT COALESCE(s.product_id, r.product_id) AS product_id,
       CASE WHEN r.set_name THEN CAST(r.val_name AS STRING) ELSE s.name END AS name,
       CASE WHEN r.set_category THEN CAST(r.val_category AS STRING) ELSE s.category END AS category,
       CASE WHEN r.set_subcategory THEN CAST(r.val_subcategory AS STRING) ELSE s.subcategory END AS subcategory,
       CASE WHEN r.set_unit_price THEN CAST(TRY_CAST(r.val_unit_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.unit_price END AS unit_price,
       CASE WHEN r.set_unit_cost THEN CAST(TRY_CAST(r.val_unit_cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) ELSE s.unit_cost END AS unit_cost,
       CASE WHEN r.set_supplier_code THEN CAST(r.val_supplier_code AS STRING) ELSE s.supplier_code END AS supplier_code,
       CASE WHEN r.set_stock THEN CAST(COALESCE(TRY_CAST(r.val_stock AS BIGINT), CAST(trunc(TRY_CAST(r.val_stock AS DOUBLE)) AS BIGINT)) AS BIGINT) ELSE s.stock END AS stock,
       CASE WHEN r.set_created_at THEN CAST(CASE WHEN regexp_full_match(r.val_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.val_created_at AS DATE) END AS DATE) ELSE s.created_at END AS created_at,
       CASE WHEN r.set_active THEN CAST(COALESCE(TRY_CAST(r.val_active AS BIGINT), CAST(trunc(TRY_CAST(r.val_active AS DOUBLE)) AS BIGINT)) AS BIGINT) ELSE s.active END AS active
FROM products s FULL OUTER JOIN r2 r ON s.product_id = r.product_id
