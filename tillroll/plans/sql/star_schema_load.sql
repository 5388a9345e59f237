WITH clean AS (SELECT DISTINCT regexp_replace(row_id, '^[ \t]+|[ \t]+$', '', 'g') AS row_id, regexp_replace(order_id, '^[ \t]+|[ \t]+$', '', 'g') AS order_id, regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') AS order_date, regexp_replace(ship_date, '^[ \t]+|[ \t]+$', '', 'g') AS ship_date, regexp_replace(ship_mode, '^[ \t]+|[ \t]+$', '', 'g') AS ship_mode, regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS customer_id, regexp_replace(customer_name, '^[ \t]+|[ \t]+$', '', 'g') AS customer_name, regexp_replace(segment, '^[ \t]+|[ \t]+$', '', 'g') AS segment, regexp_replace(country, '^[ \t]+|[ \t]+$', '', 'g') AS country, regexp_replace(city, '^[ \t]+|[ \t]+$', '', 'g') AS city, regexp_replace(state, '^[ \t]+|[ \t]+$', '', 'g') AS state, regexp_replace(postal_code, '^[ \t]+|[ \t]+$', '', 'g') AS postal_code, regexp_replace(region, '^[ \t]+|[ \t]+$', '', 'g') AS region, regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS product_id, regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category, regexp_replace(sub_category, '^[ \t]+|[ \t]+$', '', 'g') AS sub_category, regexp_replace(product_name, '^[ \t]+|[ \t]+$', '', 'g') AS product_name, regexp_replace(sales, '^[ \t]+|[ \t]+$', '', 'g') AS sales, regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS quantity, regexp_replace(discount, '^[ \t]+|[ \t]+$', '', 'g') AS discount, regexp_replace(profit, '^[ \t]+|[ \t]+$', '', 'g') AS profit FROM order_lines_raw),
v AS (SELECT *, CAST(row_id AS DECIMAL(38,0)) AS row_seq,
  CASE WHEN NOT regexp_full_match(COALESCE(order_date, ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            OR try_strptime(order_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
       WHEN NOT regexp_full_match(COALESCE(sales, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_sales'
       WHEN NOT regexp_full_match(COALESCE(quantity, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_quantity'
       WHEN NOT regexp_full_match(COALESCE(discount, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') OR TRY_CAST(discount AS DECIMAL(28,8)) < 0
            OR TRY_CAST(discount AS DECIMAL(28,8)) >= 1 THEN 'bad_discount' END AS reason
  FROM clean),
kept AS (SELECT * FROM v WHERE reason IS NULL), priced AS (
  SELECT *, CASE WHEN q = 0 THEN 0::DECIMAL(18,2)
                 ELSE (CAST(SIGN(n) * SIGN(m) * ((200 * ABS(n) + ABS(m)) // (2 * ABS(m))) AS DECIMAL(18,0)) * 0.01)::DECIMAL(18,2)
                 END AS unit_price
  FROM (SELECT *, CAST(s * 100000000 AS HUGEINT) AS n,
               CAST(CASE WHEN d > 0 THEN (1 - d) * q ELSE q END * 100000000 AS HUGEINT) AS m
        FROM (SELECT *, CAST(sales AS DECIMAL(28,8)) AS s, CAST(discount AS DECIMAL(28,8)) AS d,
                     CAST(trunc(CAST(quantity AS DECIMAL(28,8))) AS BIGINT) AS q FROM kept))),
amounts AS (SELECT *, ROUND(unit_price * q, 2)::DECIMAL(18,2) AS gross_amount FROM priced),
amounts2 AS (SELECT *, ROUND(gross_amount * d, 2)::DECIMAL(18,2) AS line_discount FROM amounts), firsts AS (
  SELECT 'product' AS kind, product_id AS natural_id, MIN(row_seq) AS f FROM kept GROUP BY 2
  UNION ALL SELECT 'customer', customer_id, MIN(row_seq) FROM kept GROUP BY 2
  UNION ALL SELECT 'sale', order_id, MIN(row_seq) FROM kept GROUP BY 2),
keys AS (SELECT kind, natural_id, ROW_NUMBER() OVER (PARTITION BY kind ORDER BY f) AS surrogate_id FROM firsts)
SELECT ks.surrogate_id AS sale_id, a.line_n,
       kp.surrogate_id AS product_id, a.q::DOUBLE AS quantity, a.unit_price, a.gross_amount, a.line_discount,
       (a.gross_amount - a.line_discount)::DECIMAL(18,2) AS net_amount
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY row_seq) AS line_n FROM amounts2) a JOIN keys ks ON ks.kind = 'sale' AND ks.natural_id IS NOT DISTINCT FROM a.order_id
JOIN keys kp ON kp.kind = 'product' AND kp.natural_id IS NOT DISTINCT FROM a.product_id
