-- uses: category_volume
SELECT CategoryName, TotalOrders, TotalProducts, unnest(['TotalQuantity', 'TotalSales']) AS "variable",
       unnest([TotalQuantity::DOUBLE, TotalSales]) AS "value"
FROM category_volume
