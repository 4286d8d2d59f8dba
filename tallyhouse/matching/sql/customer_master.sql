-- uses: customer_identity_clusters, fact_sales_current, current_orders
WITH described AS (
    SELECT 'main:' || customerid AS record_id, 0 AS rank, companyname AS company, city, country, phone,
           NULL::VARCHAR AS email, NULL::VARCHAR AS notes
    FROM main_customers
    UNION
    SELECT 'branch:' || id, 1, company, city, country_region, business_phone, email_address, notes
    FROM branch_contacts WHERE kind = 'customer'),
masters AS (
    SELECT cluster_id, count(*) AS record_count,
           first(company ORDER BY rank, record_id) FILTER (trim(company, ' ') != '') AS company,
           first(city ORDER BY rank, record_id) FILTER (trim(city, ' ') != '') AS city,
           first(country ORDER BY rank, record_id) FILTER (trim(country, ' ') != '') AS country,
           first(phone ORDER BY rank, record_id) FILTER (trim(phone, ' ') != '') AS phone,
           first(email ORDER BY rank, record_id) FILTER (trim(email, ' ') != '') AS email,
           first(notes ORDER BY rank, record_id) FILTER (trim(notes, ' ') != '') AS notes
    FROM described JOIN customer_identity_clusters USING (record_id)
    GROUP BY cluster_id),
sold AS (
    SELECT cluster_id, count(DISTINCT f.OrderID) AS orders, sum(SalesAmount) AS sales
    FROM fact_sales_current f JOIN current_orders h ON h.orderid = f.OrderID
    JOIN customer_identity_clusters ON record_id = h.source || ':' || f.CustomerID
    GROUP BY cluster_id)
SELECT masters.*, coalesce(orders, 0) AS order_count, coalesce(sales, 0)::DECIMAL(38, 8) AS sales
FROM masters LEFT JOIN sold USING (cluster_id)
