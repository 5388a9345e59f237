WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM erp_messages WHERE topic = 'erp.recommendations'),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
o AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
        AND (json_exists(txt, '$.sale_id') OR json_exists(txt, '$.recommendations'))),
r AS (SELECT "partition", "offset",
             TRY_CAST(json_extract_string(txt, '$.sale_id') AS BIGINT) AS sale_id,
             TRY_CAST(json_extract_string(txt, '$.customer_id') AS BIGINT) AS customer_id,
             "timestamp" AS arrival,
             CAST(COALESCE(json_array_length(json_extract(txt, '$.basket_products')), 0) AS INTEGER) AS basket_size,
             CAST(COALESCE(json_array_length(json_extract(txt, '$.recommendations')), 0) AS INTEGER) AS recommendation_count
      FROM o),
k AS (SELECT * FROM r WHERE sale_id IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY arrival DESC, "offset" DESC) = 1
      UNION ALL SELECT * FROM r WHERE sale_id IS NULL)
SELECT * FROM k ORDER BY arrival DESC, "offset" DESC, "partition" LIMIT 50
