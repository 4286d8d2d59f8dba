-- uses: fact_sales_current, dim_products_from_main
WITH sold AS (
    SELECT CategoryName AS category, make_date(OrderDateKey // 10000, OrderDateKey // 100 % 100, 1) AS month_start,
           sum(SalesAmount) AS sales
    FROM fact_sales_current JOIN dim_products_from_main ON ProductKey = ProductID
    WHERE OrderDateKey IS NOT NULL
    GROUP BY ALL),
spans AS (SELECT DISTINCT category, min(month_start) OVER () AS earliest, max(month_start) OVER () AS latest FROM sold),
grid AS (SELECT category, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start FROM spans)
SELECT grid.*, coalesce(sales, 0) AS exact_sales
FROM grid LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM grid.category AND sold.month_start = grid.month_start
