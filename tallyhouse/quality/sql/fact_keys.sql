-- uses: fact_sales, dim_date
SELECT 'CustomerID' AS foreign_key, 'DimCustomers' AS dimension, CustomerID AS member_key,
       CustomerID IN (SELECT c.customerid FROM main_customers c) AS known, OrderDateKey, SalesAmount
FROM fact_sales
UNION ALL
SELECT 'ProductID', 'DimProducts', ProductID::VARCHAR,
       ProductID IN (SELECT d.productid FROM main_products d), OrderDateKey, SalesAmount
FROM fact_sales
UNION ALL
SELECT 'EmployeeID', 'DimEmployees', EmployeeID::VARCHAR,
       EmployeeID IN (SELECT d.employeeid FROM main_employees d), OrderDateKey, SalesAmount
FROM fact_sales
UNION ALL
SELECT 'ShipperID', 'DimShippers', ShipperID::VARCHAR,
       ShipperID IN (SELECT d.shipperid FROM main_shippers d), OrderDateKey, SalesAmount
FROM fact_sales
UNION ALL
SELECT 'OrderDateKey', 'DimDate', OrderDateKey::VARCHAR,
       OrderDateKey IN (SELECT d.DateKey FROM dim_date d), OrderDateKey, SalesAmount
FROM fact_sales
UNION ALL
SELECT 'ShippedDateKey', 'DimDate', ShippedDateKey::VARCHAR,
       ShippedDateKey IN (SELECT d.DateKey FROM dim_date d), OrderDateKey, SalesAmount
FROM fact_sales
