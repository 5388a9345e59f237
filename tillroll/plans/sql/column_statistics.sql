WITH r AS (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)), long AS (
  SELECT 'sale_id' AS column_name, sale_id::DOUBLE AS x FROM r UNION ALL SELECT 'customer_id', customer_id::DOUBLE FROM r
  UNION ALL SELECT 'items_count', items_count::DOUBLE FROM r UNION ALL SELECT 'total_amount', total_amount::DOUBLE FROM r
  UNION ALL SELECT 'hour', hour::DOUBLE FROM r UNION ALL SELECT 'month', month::DOUBLE FROM r
  UNION ALL SELECT 'year', year::DOUBLE FROM r)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END AS std,
       MIN(x) AS min, MAX(x) AS max, MEDIAN(x) AS median,
       CASE WHEN COUNT(x) >= 3 AND VAR_POP(x) > 0 THEN SKEWNESS(x) END AS skewness,
       CASE WHEN COUNT(x) >= 4 AND VAR_POP(x) > 0 THEN KURTOSIS(x) END AS kurtosis
FROM long WHERE x IS NOT NULL GROUP BY column_name
