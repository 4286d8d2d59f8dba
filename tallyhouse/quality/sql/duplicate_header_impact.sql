-- uses: consolidate_order_lines
WITH headers AS (
    SELECT orderid, count(*) FILTER (is_main) AS main_headers, count(*) FILTER (NOT is_main) AS branch_headers
    FROM (SELECT orderid, true AS is_main FROM main_orders UNION ALL SELECT orderid, false FROM branch_orders)
    GROUP BY orderid HAVING count(*) > 1)
SELECT orderid, main_headers, branch_headers, count(*) AS line_count,
       coalesce(sum(quantity * unitprice * (1 - discount)), 0) AS order_sales,
       order_sales * (main_headers + branch_headers - 1) AS overstated_sales
FROM headers JOIN consolidate_order_lines USING (orderid)
GROUP BY orderid, main_headers, branch_headers
