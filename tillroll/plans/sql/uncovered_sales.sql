SELECT sale_id, CAST(COALESCE(len(basket_products), 0) AS INTEGER) AS basket_size,
       CASE WHEN COALESCE(len(basket_products), 0) = 0 THEN 'empty_basket' ELSE 'no_neighbours' END AS reason
FROM reco_documents WHERE COALESCE(len(recommendations), 0) = 0
