-- uses: consolidated_products
SELECT productid AS ProductKey, productname AS ProductName, categoryname AS CategoryName,
       unitprice AS StandardPrice, unitsinstock AS UnitsInStock
FROM consolidated_products LEFT JOIN main_categories USING (categoryid)
