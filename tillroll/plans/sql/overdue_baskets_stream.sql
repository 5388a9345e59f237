WITH events AS (WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.sales'),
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
FROM f WHERE raw_id IS NOT NULL AND raw_id = floor(raw_id)),
first AS (SELECT sale_id, min({'at': published, 'p': "partition", 'o': "offset", 'sale_time': sale_time}) AS e FROM events GROUP BY 1),
l AS (SELECT TRY(decode("value")) AS txt, "timestamp" FROM erp_messages WHERE topic = 'erp.sales_items'),
arrived AS (
  SELECT CAST(json_extract_string(txt, '$.sale_id') AS BIGINT) AS sale_id, min("timestamp") AS at FROM l
  WHERE txt IS NOT NULL AND json_valid(txt) AND TRY_CAST(json_extract_string(txt, '$.sale_id') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(txt, '$.line_n') AS BIGINT) IS NOT NULL GROUP BY 1),
clock AS (SELECT max("timestamp") AS now FROM erp_messages WHERE topic IN ('erp.sales', 'erp.sales_items'))
SELECT f.sale_id, e.at AS announced_at, e.sale_time AS sale_time
FROM first f LEFT JOIN arrived a ON a.sale_id = f.sale_id, clock
WHERE now > e.at + INTERVAL 10 MINUTES AND (a.at IS NULL OR a.at > e.at + INTERVAL 10 MINUTES)
