WITH l AS (
  SELECT sale_id, count(*) AS n, sum(gross_amount) AS gross, sum(gross_amount - line_discount) AS net FROM sales_items GROUP BY sale_id),
both_sides AS (SELECT * EXCLUDE (gross_amount), h.gross_amount AS header_gross FROM sale_headers h JOIN l USING (sale_id)),
compared AS (
  SELECT 'items_count' AS check_name, sale_id, items_count AS stored, n AS expected, 0 AS allowed FROM both_sides
  UNION ALL SELECT 'gross_amount', sale_id, header_gross, gross, 0 FROM both_sides
  UNION ALL SELECT 'tax', sale_id, tax, round(CAST(0.13 AS DECIMAL(3, 2)) * (net - discount_header), 2), 0.01 FROM both_sides
  UNION ALL SELECT 'total_amount', sale_id, total_amount, net - discount_header + tax, 0 FROM both_sides)
SELECT 'no_header' AS check_name, sale_id, CAST(NULL AS DECIMAL(18, 2)) AS stored, CAST(NULL AS DECIMAL(18, 2)) AS expected
FROM l ANTI JOIN sale_headers USING (sale_id)
UNION ALL SELECT 'no_lines', sale_id, NULL, NULL FROM sale_headers ANTI JOIN sales_items USING (sale_id)
UNION ALL SELECT 'unknown_customer', sale_id, NULL, NULL FROM sale_headers h
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id)
UNION ALL SELECT DISTINCT 'unknown_product', sale_id, NULL, NULL FROM sales_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT check_name, sale_id, CAST(stored AS DECIMAL(18, 2)), CAST(expected AS DECIMAL(18, 2)) FROM compared
  WHERE stored IS NULL OR abs(stored - expected) > allowed
