SELECT CAST(year(sale_datetime) AS INTEGER) AS year, CAST(month(sale_datetime) AS INTEGER) AS month,
       (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',
         'Octubre','Noviembre','Diciembre'])[month(sale_datetime)] AS month_name,
       store_id, COALESCE(SUM(total_amount), 0)::DOUBLE AS total_sales
FROM sale_headers WHERE sale_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 4
