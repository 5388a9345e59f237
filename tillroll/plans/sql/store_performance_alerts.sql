WITH sold AS (
  SELECT store_id, CAST(sale_datetime AS DATE) AS date, coalesce(sum(total_amount), 0) AS revenue
  FROM sale_headers WHERE store_id IS NOT NULL AND sale_datetime IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST((SELECT max(date) FROM sold) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM sold GROUP BY store_id),
filled AS (SELECT store_id, date, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN sold USING (store_id, date)),
-- Each day is paired with the 28 days before it.
judged AS (
  SELECT a.store_id, a.date, a.revenue, avg(b.revenue) AS baseline_mean, stddev_samp(CAST(b.revenue AS DOUBLE)) AS baseline_sd
  FROM filled a JOIN filled b ON a.store_id = b.store_id AND b.date BETWEEN a.date - 28 AND a.date - 1
  GROUP BY 1, 2, 3 HAVING count(*) = 28 AND min(b.revenue) < max(b.revenue))
SELECT store_id, date, CAST(revenue AS DOUBLE) AS revenue, CAST(baseline_mean AS DOUBLE) AS baseline_mean, baseline_sd,
  CASE WHEN revenue > baseline_mean THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE abs(CAST(revenue AS DOUBLE) - baseline_mean) > 3 * baseline_sd
