WITH e AS (SELECT sale_id, UNNEST(recommendations) AS e, UNNEST(generate_series(1, len(recommendations))) AS pos
           FROM reco_documents WHERE len(recommendations) > 0),
s AS (SELECT sale_id, pos, e, COALESCE(e.relevancia, e.score) AS score FROM e),
d AS (SELECT *, MIN(score) OVER w AS lo, MAX(score) OVER w AS hi, COUNT(*) OVER w AS n,
             ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY ROUND(score, 4) DESC NULLS LAST, pos) AS rank
      FROM s WINDOW w AS (PARTITION BY sale_id)),
x AS (SELECT *, 100.0 * (score - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS x FROM d),
flat AS (SELECT sale_id, CAST(rank AS INTEGER) AS rank, e.product_id AS product_id,
       COALESCE(e.product_name, e.name, 'Producto #' || e.product_id) AS product_name, score,
       COALESCE(e.relevancia_percentage, ROUND(x, 2)) AS relevancia_percentage,
       COALESCE(e.confidence_percentage, ROUND(LEAST(100.0, 1.2 * x), 2)) AS confidence_percentage,
       COALESCE(e.ranking_percentage, ROUND(100.0 * (n - rank + 1) / n, 2)) AS ranking_percentage
FROM x)
SELECT * FROM flat
