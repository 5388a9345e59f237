WITH r AS (SELECT * FROM (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)) x WHERE hour IS NOT NULL AND store_id IS NOT NULL),
     h AS (SELECT DISTINCT hour FROM r), s AS (SELECT DISTINCT store_id FROM r),
     c AS (SELECT hour, store_id, SUM(total_amount) AS t FROM r GROUP BY 1, 2)
SELECT h.hour, s.store_id, ROUND(COALESCE(c.t, 0), 2)::DOUBLE AS total_sales
FROM h CROSS JOIN s LEFT JOIN c ON c.hour = h.hour AND c.store_id = s.store_id
ORDER BY 1, 2
