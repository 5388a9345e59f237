WITH t AS (SELECT topic, "partition", "value", TRY(decode("value")) AS txt FROM erp_messages),
c AS (SELECT *, CASE WHEN "value" IS NULL THEN 'bad'
                     WHEN txt IS NULL THEN 'bad'
                     WHEN NOT json_valid(txt) THEN 'bad'
                     WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'bad'
                     WHEN json_keys(txt::JSON) = ['init'] AND (txt::JSON ->> '$.init') = 'true' THEN 'init'
                     ELSE 'object' END AS kind
      FROM t),
s AS (SELECT topic, "partition",
             CASE WHEN kind = 'init' THEN 'init'
                  WHEN kind = 'bad' THEN 'failed'
                  WHEN topic = 'erp.products' AND json_extract_string(txt, '$.product_id') IS NOT NULL THEN 'processed'
                  WHEN topic = 'erp.customers' AND json_extract_string(txt, '$.customer_id') IS NOT NULL THEN 'processed'
                  WHEN topic = 'erp.sales' AND (json_extract_string(txt, '$.sale_id') IS NOT NULL
                                                OR json_extract_string(txt, '$.id') IS NOT NULL) THEN 'processed'
                  WHEN topic = 'erp.sales_items' AND json_extract_string(txt, '$.sale_id') IS NOT NULL
                                                 AND json_extract_string(txt, '$.line_n') IS NOT NULL THEN 'processed'
                  WHEN topic = 'erp.recommendations' AND (json_extract_string(txt, '$.sale_id') IS NOT NULL
                                                OR json_extract_string(txt, '$.recommendations') IS NOT NULL) THEN 'processed'
                  ELSE 'failed' END AS status
      FROM c)
SELECT topic, "partition", status, COUNT(*) AS messages FROM s GROUP BY 1, 2, 3
