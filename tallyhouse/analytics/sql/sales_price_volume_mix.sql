-- uses: fact_sales_current, dim_products_from_main
WITH yearly AS (
    SELECT CategoryName AS category, ProductID, OrderDateKey // 10000 AS year, sum(SalesAmount) AS sales,
           sum(OrderQuantity) AS quantity
    FROM fact_sales_current LEFT JOIN dim_products_from_main ON ProductKey = ProductID
    WHERE OrderDateKey IS NOT NULL AND SalesAmount IS NOT NULL
    GROUP BY ALL),
years AS (SELECT unnest(generate_series(min(year) + 1, max(year)))::INT AS order_year FROM yearly),
cells AS (
    SELECT category, order_year, coalesce(sum(sales) FILTER (year = order_year - 1), 0) AS previous_sales,
           coalesce(sum(sales) FILTER (year = order_year), 0) AS sales
    FROM yearly, years GROUP BY ALL),
continuing AS (
    SELECT n.category, n.year, sum(n.sales - o.sales) AS change,
           sum(o.sales) * (sum(n.quantity) / sum(o.quantity) - 1) AS volume,
           sum(n.quantity * (o.sales / o.quantity)) - sum(n.quantity) * (sum(o.sales) / sum(o.quantity)) AS mix,
           sum(n.quantity * (n.sales / n.quantity - o.sales / o.quantity)) AS price
    FROM yearly n JOIN yearly o ON o.ProductID = n.ProductID AND o.year = n.year - 1
    WHERE n.quantity > 0 AND o.quantity > 0 GROUP BY ALL)
SELECT cells.*, coalesce(volume, 0) AS volume_effect, coalesce(mix, 0) AS mix_effect,
       coalesce(price, 0) AS price_effect, (sales - previous_sales - coalesce(change, 0))::DOUBLE AS assortment_effect
FROM cells LEFT JOIN continuing ON continuing.category IS NOT DISTINCT FROM cells.category AND year = order_year
