-- uses: monthly_sales_trend, ranked_employees, ranked_categories, top_countries, shipping_status, top_products
SELECT 'monthly_sales_trend' AS chart, 'MonthlySales' AS series,
       row_number() OVER (ORDER BY "Year", "Month")::INT AS "position", YearMonth AS "label",
       MonthlySales AS "value"
FROM monthly_sales_trend
UNION ALL SELECT 'employee_performance', 'TotalSales', "Rank", EmployeeName, TotalSales FROM ranked_employees
UNION ALL SELECT 'category_volume', 'TotalQuantity', "Rank", CategoryName, TotalQuantity FROM ranked_categories
UNION ALL
SELECT 'category_comparison', 'TotalQuantity', "Rank", CategoryName, TotalQuantity FROM ranked_categories
UNION ALL SELECT 'category_comparison', 'TotalSales', "Rank", CategoryName, TotalSales FROM ranked_categories
UNION ALL SELECT 'top_countries', 'TotalSales', "Rank", Country, TotalSales FROM top_countries
UNION ALL
SELECT 'shipping_status', 'OrderCount', row_number() OVER (ORDER BY ShippingStatus)::INT, ShippingStatus, OrderCount
FROM shipping_status
UNION ALL SELECT 'top_products', 'TotalSales', "Rank", ProductName, TotalSales FROM top_products
