WITH daily AS (SELECT CAST(sale_datetime AS DATE) AS date, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales, COUNT(*) AS total_orders, AVG(total_amount)::DOUBLE AS avg_order_value, COUNT(DISTINCT customer_id) AS total_customers, COALESCE(SUM(items_count), 0)::BIGINT AS total_items FROM sale_headers GROUP BY 1), long AS (
  SELECT 'total_sales' AS column_name, total_sales::DOUBLE AS x FROM daily
  UNION ALL SELECT 'total_orders', total_orders::DOUBLE FROM daily
  UNION ALL SELECT 'avg_order_value', avg_order_value::DOUBLE FROM daily
  UNION ALL SELECT 'total_customers', total_customers::DOUBLE FROM daily
  UNION ALL SELECT 'total_items', total_items::DOUBLE FROM daily)
SELECT column_name, COUNT(x) AS count, ROUND(AVG(x), 2) AS mean,
       ROUND(CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END, 2) AS std, ROUND(MIN(x), 2) AS min,
       ROUND(QUANTILE_CONT(x, 0.25), 2) AS q25, ROUND(QUANTILE_CONT(x, 0.5), 2) AS q50,
       ROUND(QUANTILE_CONT(x, 0.75), 2) AS q75, ROUND(MAX(x), 2) AS max
FROM long GROUP BY column_name
