-- uses: consolidate_order_lines, dim_products_from_main
SELECT CategoryName AS category, discount, count(*) AS line_count, avg(quantity) AS mean_quantity,
       sum(quantity * unitprice)::DECIMAL(38, 8) AS gross_sales,
       sum(quantity * unitprice * discount) AS discount_amount, gross_sales - discount_amount AS net_sales
FROM consolidate_order_lines JOIN dim_products_from_main ON ProductKey = productid
WHERE quantity * unitprice * discount IS NOT NULL
GROUP BY category, discount
