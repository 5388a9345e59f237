WITH entries AS (
  SELECT sale_id, customer_id AS own, coalesce(created_at, "timestamp") AS recommended_at, unnest(recommendations).product_id AS product_id
  FROM reco_documents),
recommended AS (
  SELECT DISTINCT e.sale_id, e.product_id, coalesce(e.own, h.customer_id) AS customer_id, e.recommended_at
  FROM entries e LEFT JOIN sale_headers h ON h.sale_id = e.sale_id WHERE e.product_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id, sale_datetime, h.sale_id FROM sale_headers h JOIN sales_items i ON i.sale_id = h.sale_id),
answered AS (
  SELECT r.sale_id, r.product_id, r.customer_id, r.recommended_at, min({'at': b.sale_datetime, 'sale': b.sale_id}) FILTER (b.sale_id IS NOT NULL) AS first
  FROM recommended r LEFT JOIN bought b
    ON b.customer_id = r.customer_id AND b.product_id = r.product_id AND b.sale_datetime > r.recommended_at
  GROUP BY 1, 2, 3, 4)
SELECT sale_id, product_id, customer_id, recommended_at, first.at AS bought_at, first.sale AS bought_sale_id FROM answered
