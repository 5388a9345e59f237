WITH clean AS (SELECT DISTINCT regexp_replace(row_id, '^[ \t]+|[ \t]+$', '', 'g') AS row_id, regexp_replace(order_id, '^[ \t]+|[ \t]+$', '', 'g') AS order_id, regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') AS order_date, regexp_replace(ship_date, '^[ \t]+|[ \t]+$', '', 'g') AS ship_date, regexp_replace(ship_mode, '^[ \t]+|[ \t]+$', '', 'g') AS ship_mode, regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS customer_id, regexp_replace(customer_name, '^[ \t]+|[ \t]+$', '', 'g') AS customer_name, regexp_replace(segment, '^[ \t]+|[ \t]+$', '', 'g') AS segment, regexp_replace(country, '^[ \t]+|[ \t]+$', '', 'g') AS country, regexp_replace(city, '^[ \t]+|[ \t]+$', '', 'g') AS city, regexp_replace(state, '^[ \t]+|[ \t]+$', '', 'g') AS state, regexp_replace(postal_code, '^[ \t]+|[ \t]+$', '', 'g') AS postal_code, regexp_replace(region, '^[ \t]+|[ \t]+$', '', 'g') AS region, regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS product_id, regexp_replace(category, '^[ \t]+|[ \t]+$', '', 'g') AS category, regexp_replace(sub_category, '^[ \t]+|[ \t]+$', '', 'g') AS sub_category, regexp_replace(product_name, '^[ \t]+|[ \t]+$', '', 'g') AS product_name, regexp_replace(sales, '^[ \t]+|[ \t]+$', '', 'g') AS sales, regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS quantity, regexp_replace(discount, '^[ \t]+|[ \t]+$', '', 'g') AS discount, regexp_replace(profit, '^[ \t]+|[ \t]+$', '', 'g') AS profit FROM order_lines_raw),
v AS (SELECT *, CAST(row_id AS DECIMAL(38,0)) AS row_seq,
  CASE WHEN NOT regexp_full_match(COALESCE(order_date, ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            OR try_strptime(order_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
       WHEN NOT regexp_full_match(COALESCE(sales, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_sales'
       WHEN NOT regexp_full_match(COALESCE(quantity, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_quantity'
       WHEN NOT regexp_full_match(COALESCE(discount, ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') OR TRY_CAST(discount AS DECIMAL(28,8)) < 0
            OR TRY_CAST(discount AS DECIMAL(28,8)) >= 1 THEN 'bad_discount' END AS reason
  FROM clean),
kept AS (SELECT * FROM v WHERE reason IS NULL)
SELECT row_id, order_id, reason FROM v WHERE reason IS NOT NULL
