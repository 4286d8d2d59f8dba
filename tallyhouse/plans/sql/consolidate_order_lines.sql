-- uses: stacked_lines
SELECT * EXCLUDE (source) FROM stacked_lines
QUALIFY row_number() OVER (
    PARTITION BY orderid, productid
    ORDER BY source = 'branch', enteredat, unitprice NULLS LAST, quantity NULLS LAST, discount NULLS LAST,
             line_status NULLS LAST) = 1
