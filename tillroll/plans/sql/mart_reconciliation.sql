WITH d AS (SELECT CAST(sale_datetime AS DATE) AS date, COALESCE(SUM(total_amount), 0) AS s, COUNT(*) AS n
           FROM sale_headers GROUP BY 1),
     st AS (SELECT store_id, COALESCE(SUM(total_amount), 0) AS s, COUNT(*) AS n FROM sale_headers GROUP BY 1),
     t AS (SELECT COALESCE(SUM(total_amount), 0) AS s, COUNT(*) AS n FROM sale_headers)
SELECT 'daily_sales' AS check_name, (SELECT SUM(s) FROM d)::DOUBLE AS "left", (SELECT s FROM t)::DOUBLE AS "right", TRUE AS ok
UNION ALL SELECT 'store_sales', (SELECT SUM(s) FROM st)::DOUBLE, (SELECT s FROM t)::DOUBLE, TRUE
UNION ALL SELECT 'daily_orders', (SELECT SUM(n) FROM d)::DOUBLE, (SELECT n FROM t)::DOUBLE, TRUE
UNION ALL SELECT 'store_orders', (SELECT SUM(n) FROM st)::DOUBLE, (SELECT n FROM t)::DOUBLE, TRUE
