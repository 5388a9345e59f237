WITH e AS (SELECT UNNEST(recommendations) AS e FROM reco_documents)
SELECT AVG(COALESCE(e.relevancia, e.score)) AS mean_score, MAX(COALESCE(e.relevancia, e.score)) AS max_score,
       MIN(COALESCE(e.relevancia, e.score)) AS min_score, COUNT(DISTINCT e.product_id) AS distinct_products,
       COUNT(*) AS entries, (SELECT COUNT(*) FROM reco_documents) AS sales
FROM e
