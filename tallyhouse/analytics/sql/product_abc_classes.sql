-- uses: consolidate_order_lines
WITH products AS (
    SELECT productid, sum(quantity * unitprice * (1 - discount)) AS exact_sales
    FROM consolidate_order_lines WHERE productid IS NOT NULL
    GROUP BY productid HAVING exact_sales > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(exact_sales) OVER best_first AS cumulative,
           sum(exact_sales) OVER () AS total
    FROM products WINDOW best_first AS (ORDER BY exact_sales DESC, productid))
SELECT productid, exact_sales::DOUBLE AS sales, sales_rank, cumulative / total AS cumulative_share,
       CASE WHEN (cumulative - exact_sales) * 100 < total * 80 THEN 'A'
            WHEN (cumulative - exact_sales) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
