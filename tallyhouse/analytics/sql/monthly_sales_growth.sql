-- uses: category_month_grid
SELECT category, month_start, exact_sales::DOUBLE AS sales,
       (exact_sales - lag(exact_sales, 1) OVER in_time) / nullif(lag(exact_sales, 1) OVER in_time, 0) AS month_growth,
       (exact_sales - lag(exact_sales, 12) OVER in_time) / nullif(lag(exact_sales, 12) OVER in_time, 0) AS year_growth,
       sum(exact_sales) OVER (PARTITION BY category, year(month_start) ORDER BY month_start)::DOUBLE AS year_to_date
FROM category_month_grid
WINDOW in_time AS (PARTITION BY category ORDER BY month_start)
