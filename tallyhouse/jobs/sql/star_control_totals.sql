-- uses: fact_sales, dim_date, dim_customers, dim_products, dim_employees, dim_shippers, dim_suppliers
SELECT 'FactSales' AS table_name, count(*) AS row_count, count(DISTINCT OrderID) AS distinct_keys,
       sum(SalesAmount) AS sales_amount
FROM fact_sales
UNION ALL SELECT 'DimDate', count(*), count(DISTINCT DateKey), NULL FROM dim_date
UNION ALL SELECT 'DimCustomers', count(*), count(DISTINCT CustomerKey), NULL FROM dim_customers
UNION ALL SELECT 'DimProducts', count(*), count(DISTINCT ProductKey), NULL FROM dim_products
UNION ALL SELECT 'DimEmployees', count(*), count(DISTINCT EmployeeKey), NULL FROM dim_employees
UNION ALL SELECT 'DimShippers', count(*), count(DISTINCT ShipperKey), NULL FROM dim_shippers
UNION ALL SELECT 'DimSuppliers', count(*), count(DISTINCT SupplierKey), NULL FROM dim_suppliers
