SELECT 'sale_headers' AS table_name, COUNT(*) AS rows, SUM(total_amount)::DOUBLE AS revenue,
       COUNT(DISTINCT sale_id) AS orders FROM sale_headers
UNION ALL SELECT 'sales_items', COUNT(*), SUM(net_amount)::DOUBLE, COUNT(DISTINCT sale_id) FROM sales_items
UNION ALL SELECT 'products', COUNT(*), NULL, NULL FROM products
UNION ALL SELECT 'customers', COUNT(*), NULL, NULL FROM customers
