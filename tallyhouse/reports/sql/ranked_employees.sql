-- uses: fact_sales, dim_employees
SELECT row_number() OVER (
           ORDER BY sum(SalesAmount) DESC NULLS LAST, FirstName NULLS FIRST, LastName NULLS FIRST,
                    Title NULLS FIRST, City NULLS FIRST, Country NULLS FIRST)::INT AS "Rank",
       FirstName || ' ' || LastName AS EmployeeName, Title, City, Country,
       sum(SalesAmount)::DOUBLE AS TotalSales, count(DISTINCT OrderID) AS TotalOrders,
       avg(SalesAmount) AS AvgOrderValue
FROM fact_sales JOIN dim_employees ON EmployeeKey = EmployeeID
GROUP BY FirstName, LastName, Title, City, Country
