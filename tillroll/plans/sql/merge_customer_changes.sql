WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.customers'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
        AND NOT (json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true')),
k AS (SELECT COALESCE(TRY_CAST(json_extract_string(txt, '$.customer_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(txt, '$.customer_id') AS DOUBLE)) AS BIGINT)) AS customer_id,
       txt, "offset", "partition" FROM o),
kv AS (SELECT customer_id, fl.f, json_extract_string(txt, '$.' || fl.f) AS v, ("offset", "partition") AS ord
       FROM k, (VALUES ('first_name'), ('last_name'), ('email'), ('phone'), ('city'), ('state'), ('country'), ('segment'), ('age'), ('registration_date')) AS fl(f)
       WHERE customer_id IS NOT NULL AND json_exists(txt, '$.' || fl.f)),
r AS (SELECT customer_id,
       bool_or(f = 'first_name') AS set_first_name, arg_max_null(v, ord) FILTER (WHERE f = 'first_name') AS val_first_name,
       bool_or(f = 'last_name') AS set_last_name, arg_max_null(v, ord) FILTER (WHERE f = 'last_name') AS val_last_name,
       bool_or(f = 'email') AS set_email, arg_max_null(v, ord) FILTER (WHERE f = 'email') AS val_email,
       bool_or(f = 'phone') AS set_phone, arg_max_null(v, ord) FILTER (WHERE f = 'phone') AS val_phone,
       bool_or(f = 'city') AS set_city, arg_max_null(v, ord) FILTER (WHERE f = 'city') AS val_city,
       bool_or(f = 'state') AS set_state, arg_max_null(v, ord) FILTER (WHERE f = 'state') AS val_state,
       bool_or(f = 'country') AS set_country, arg_max_null(v, ord) FILTER (WHERE f = 'country') AS val_country,
       bool_or(f = 'segment') AS set_segment, arg_max_null(v, ord) FILTER (WHERE f = 'segment') AS val_segment,
       bool_or(f = 'age') AS set_age, arg_max_null(v, ord) FILTER (WHERE f = 'age') AS val_age,
       bool_or(f = 'registration_date') AS set_registration_date, arg_max_null(v, ord) FILTER (WHERE f = 'registration_date') AS val_registration_date
      FROM kv GROUP BY customer_id),
ks AS (SELECT customer_id FROM k WHERE customer_id IS NOT NULL GROUP BY customer_id),
r2 AS (SELECT ks.*, r.set_first_name, r.val_first_name, r.set_last_name, r.val_last_name, r.set_email, r.val_email, r.set_phone, r.val_phone, r.set_city, r.val_city, r.set_state, r.val_state, r.set_country, r.val_country, r.set_segment, r.val_segment, r.set_age, r.val_age, r.set_registration_date, r.val_registration_date FROM ks LEFT JOIN r USING (customer_id))
SELECT COALESCE(s.customer_id, r.customer_id) AS customer_id,
       CASE WHEN r.set_first_name THEN CAST(r.val_first_name AS STRING) ELSE s.first_name END AS first_name,
       CASE WHEN r.set_last_name THEN CAST(r.val_last_name AS STRING) ELSE s.last_name END AS last_name,
       CASE WHEN r.set_email THEN CAST(r.val_email AS STRING) ELSE s.email END AS email,
       CASE WHEN r.set_phone THEN CAST(r.val_phone AS STRING) ELSE s.phone END AS phone,
       CASE WHEN r.set_city THEN CAST(r.val_city AS STRING) ELSE s.city END AS city,
       CASE WHEN r.set_state THEN CAST(r.val_state AS STRING) ELSE s.state END AS state,
       CASE WHEN r.set_country THEN CAST(r.val_country AS STRING) ELSE s.country END AS country,
       CASE WHEN r.set_segment THEN CAST(r.val_segment AS STRING) ELSE s.segment END AS segment,
       CASE WHEN r.set_age THEN CAST(COALESCE(TRY_CAST(r.val_age AS BIGINT), CAST(trunc(TRY_CAST(r.val_age AS DOUBLE)) AS BIGINT)) AS BIGINT) ELSE s.age END AS age,
       CASE WHEN r.set_registration_date THEN CAST(CASE WHEN regexp_full_match(r.val_registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.val_registration_date AS DATE) END AS DATE) ELSE s.registration_date END AS registration_date
FROM customers s FULL OUTER JOIN r2 r ON s.customer_id = r.customer_id
