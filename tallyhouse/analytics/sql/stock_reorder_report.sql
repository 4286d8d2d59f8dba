-- uses: fact_sales_current
WITH recent AS (
    SELECT *, strptime(OrderDateKey::VARCHAR, '%Y%m%d')::DATE AS order_day FROM fact_sales_current
    QUALIFY max(order_day) OVER () - order_day < 90),
demand AS (SELECT ProductID, sum(OrderQuantity) AS quantity FROM recent WHERE OrderQuantity > 0 GROUP BY ProductID)
SELECT p.productid, coalesce(quantity, 0)::BIGINT AS recent_quantity,
       coalesce(unitsinstock, 0)::BIGINT + coalesce(unitsonorder, 0) AS available_units,
       90 * available_units / nullif(recent_quantity, 0) AS days_of_cover,
       coalesce(available_units <= reorderlevel, false) AS reorder
FROM main_products p LEFT JOIN demand ON demand.ProductID = p.productid
WHERE discontinued IS NOT TRUE
