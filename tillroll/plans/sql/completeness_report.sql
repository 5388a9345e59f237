SELECT COUNT(*) AS rows, 7 AS numeric_columns,
       COUNT(*) FILTER (WHERE sale_id IS NOT NULL AND sale_datetime IS NOT NULL AND customer_id IS NOT NULL
         AND store_id IS NOT NULL AND payment_type IS NOT NULL AND items_count IS NOT NULL AND total_amount IS NOT NULL
         AND date IS NOT NULL AND hour IS NOT NULL AND weekday IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL) AS complete_rows,
       CASE WHEN COUNT(*) > 0 THEN ROUND(100.0 * COUNT(*) FILTER (WHERE sale_id IS NOT NULL AND sale_datetime IS NOT NULL
         AND customer_id IS NOT NULL AND store_id IS NOT NULL AND payment_type IS NOT NULL AND items_count IS NOT NULL
         AND total_amount IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND weekday IS NOT NULL AND month IS NOT NULL
         AND year IS NOT NULL) / COUNT(*), 1) END AS complete_pct
FROM (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)) r
