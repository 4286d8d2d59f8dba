-- uses: category_month_grid
SELECT category, count(*)::INT AS month_count,
       if(count(*) > 1, regr_slope(y, x), NULL) AS slope, if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT category, exact_sales::DOUBLE AS y, row_number() OVER (PARTITION BY category ORDER BY month_start) - 1 AS x
    FROM category_month_grid)
GROUP BY category
