-- uses: fact_sales, fact_sales_at_midyear
WITH differing AS (
    (SELECT * FROM fact_sales EXCEPT ALL SELECT * FROM fact_sales_at_midyear)
    UNION ALL
    (SELECT * FROM fact_sales_at_midyear EXCEPT ALL SELECT * FROM fact_sales)),
states AS (
    SELECT 'before' AS state, * FROM fact_sales_at_midyear
    UNION ALL SELECT 'after', * FROM fact_sales
    UNION ALL SELECT 'differing', * FROM differing)
SELECT OrderDateKey // 100 AS order_month,
       count(*) FILTER (state = 'before') AS rows_before, count(*) FILTER (state = 'after') AS rows_after,
       sum(SalesAmount) FILTER (state = 'before') AS sales_before,
       sum(SalesAmount) FILTER (state = 'after') AS sales_after, bool_or(state = 'differing') AS rewritten
FROM states
GROUP BY 1
