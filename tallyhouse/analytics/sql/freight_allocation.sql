-- uses: fact_sales_current
SELECT OrderID AS orderid, ProductID AS productid, Freight AS order_freight,
       Freight::DOUBLE * if(sum(weight) OVER one_order = 0,
                            1 / count(*) OVER one_order, weight / sum(weight) OVER one_order) AS allocated_freight
FROM (SELECT *, if(SalesAmount > 0, SalesAmount, 0) AS weight FROM fact_sales_current WHERE Freight IS NOT NULL)
WINDOW one_order AS (PARTITION BY OrderID)
