SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, sale_id DESC) AS INTEGER) AS rank,
       sale_id, customer_id, "timestamp", COALESCE(created_at, "timestamp") AS created_at,
       CAST(COALESCE(len(recommendations), 0) AS INTEGER) AS recommendation_count, algo
FROM reco_documents ORDER BY rank LIMIT 50
