-- uses: fact_sales, fact_keys, monthly_sales_trend, employee_performance, category_volume, sales_by_country
-- uses: shipping_status, product_performance
WITH reports (report, report_rows, foreign_key) AS (
    SELECT 'monthly_sales_trend', count(*), 'OrderDateKey' FROM monthly_sales_trend
    UNION ALL SELECT 'employee_performance', count(*), 'EmployeeID' FROM employee_performance
    UNION ALL SELECT 'category_volume', count(*), 'ProductID' FROM category_volume
    UNION ALL SELECT 'sales_by_country', count(*), 'CustomerID' FROM sales_by_country
    UNION ALL SELECT 'shipping_status', count(*), NULL FROM shipping_status
    UNION ALL SELECT 'product_performance', count(*), 'ProductID' FROM product_performance),
joined_sales AS (SELECT foreign_key, sum(SalesAmount) AS sales FROM fact_keys WHERE known GROUP BY foreign_key),
totals AS (
    SELECT report, report_rows, foreign_key, sales,
           (SELECT coalesce(sum(SalesAmount), 0) FROM fact_sales) AS control_sales
    FROM reports LEFT JOIN joined_sales USING (foreign_key))
SELECT report, report_rows, if(foreign_key IS NULL, control_sales, coalesce(sales, 0)) AS report_sales,
       control_sales, control_sales - report_sales AS difference, difference = 0 AS reconciled
FROM totals
