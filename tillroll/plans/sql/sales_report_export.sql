SELECT sale_id, sale_datetime, store_id, payment_type, total_amount, items_count FROM sale_headers
