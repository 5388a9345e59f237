WITH l AS (SELECT i.* FROM sales_items i WHERE i.sale_id IN (SELECT sale_id FROM reco_documents)),
priced AS (SELECT sale_id, line_n, product_id, quantity, unit_price::DOUBLE AS unit_price,
                  COALESCE(net_amount::DOUBLE, quantity * unit_price::DOUBLE) AS subtotal,
                  SUM(COALESCE(net_amount, 0)) OVER (PARTITION BY sale_id)::DOUBLE AS basket_total FROM l),
missing AS (SELECT sale_id, CAST(UNNEST(generate_series(1, len(basket_products))) AS BIGINT) AS line_n,
                   UNNEST(basket_products) AS product_id
            FROM reco_documents WHERE sale_id NOT IN (SELECT sale_id FROM l) AND len(basket_products) > 0),
u AS (SELECT * FROM priced UNION ALL
      SELECT sale_id, line_n, product_id, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM missing)
SELECT u.sale_id, u.line_n, u.product_id, COALESCE(p.name, 'Producto #' || u.product_id) AS product_name,
       COALESCE(p.category, 'Sin categoría') AS category, u.quantity, u.unit_price, u.subtotal, u.basket_total
FROM u LEFT JOIN products p USING (product_id)
