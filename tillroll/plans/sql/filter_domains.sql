WITH v AS (
  SELECT DISTINCT 'year' AS domain, CAST(year(sale_datetime) AS BIGINT) AS n, NULL::VARCHAR AS s FROM sale_headers WHERE sale_datetime IS NOT NULL
  UNION SELECT DISTINCT 'month', CAST(month(sale_datetime) AS BIGINT), NULL FROM sale_headers WHERE sale_datetime IS NOT NULL
  UNION SELECT DISTINCT 'store_id', NULL, store_id FROM sale_headers WHERE store_id IS NOT NULL
  UNION SELECT DISTINCT 'payment_type', NULL, payment_type FROM sale_headers WHERE payment_type IS NOT NULL)
SELECT domain, COALESCE(CAST(n AS VARCHAR), s) AS value,
       CAST(ROW_NUMBER() OVER (PARTITION BY domain ORDER BY n, s COLLATE "binary") AS INTEGER) AS ordinal FROM v
UNION ALL SELECT 'min_date', strftime(MIN(CAST(sale_datetime AS DATE)), '%Y-%m-%d'), 1 FROM sale_headers HAVING MIN(sale_datetime) IS NOT NULL
UNION ALL SELECT 'max_date', strftime(MAX(CAST(sale_datetime AS DATE)), '%Y-%m-%d'), 1 FROM sale_headers HAVING MAX(sale_datetime) IS NOT NULL
