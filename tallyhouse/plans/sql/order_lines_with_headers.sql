-- uses: consolidate_order_lines, union_sources
SELECT l.* EXCLUDE (line_status), h.customerid, h.employeeid, h.orderdate, h.requireddate, h.shippeddate,
       h.shipvia, h.freight, h.shipcountry, h.enteredat AS header_enteredat, h.payment_type
FROM consolidate_order_lines l LEFT JOIN union_sources h ON h.orderid = l.orderid
