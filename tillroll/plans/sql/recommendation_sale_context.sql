WITH d AS (SELECT r.sale_id, COALESCE(r.customer_id, h.customer_id) AS customer_id, h.store_id, h.payment_type,
                  h.total_amount, COALESCE(h.items_count, len(r.basket_products)) AS items_count
           FROM reco_documents r LEFT JOIN sale_headers h USING (sale_id)),
n AS (SELECT d.*, c.email, trim(concat_ws(' ', trim(c.first_name, E' \t\n\r'), trim(c.last_name, E' \t\n\r')), E' \t\n\r') AS full_name
      FROM d LEFT JOIN customers c USING (customer_id))
SELECT sale_id, COALESCE(store_id, 'N/A') AS store_id, COALESCE(payment_type, 'N/A') AS payment_type,
       COALESCE(total_amount::DOUBLE, 0.0) AS total_amount, CAST(items_count AS BIGINT) AS items_count, customer_id,
       CASE WHEN customer_id IS NULL THEN NULL WHEN COALESCE(full_name, '') = '' THEN 'Cliente #' || customer_id ELSE full_name END AS customer_name,
       COALESCE(email, 'N/A') AS email
FROM n
