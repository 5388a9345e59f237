WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "value"
           FROM erp_messages),
t AS (SELECT *, TRY(decode("value")) AS txt FROM d),
c AS (SELECT *, CASE WHEN "value" IS NULL THEN 'null_value'
                     WHEN txt IS NULL THEN 'not_utf8'
                     WHEN NOT json_valid(txt) THEN 'bad_json'
                     WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'not_object' END AS reason
      FROM t)
SELECT topic, "partition", "offset", regexp_replace(topic, '^erp\.', '') AS entity,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true' THEN 'init'
            ELSE 'routed' END AS status,
       reason
FROM c
