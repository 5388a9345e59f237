SELECT * FROM (SELECT sale_id, sale_datetime, customer_id, store_id, payment_type, items_count, total_amount::DOUBLE AS total_amount, CAST(sale_datetime AS DATE) AS date, CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday, CAST(month(sale_datetime) AS INTEGER) AS month, CAST(year(sale_datetime) AS INTEGER) AS year FROM (SELECT * FROM sale_headers ORDER BY ingest_seq DESC LIMIT 5000)) r
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AND store_id = 'STORE-CE' AND payment_type = 'Tarjeta'
