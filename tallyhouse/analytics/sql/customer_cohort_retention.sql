-- uses: current_orders
WITH placed AS (
    SELECT customerid, date_trunc('month', orderdate)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customerid) AS cohort_month
    FROM current_orders WHERE customerid IS NOT NULL AND orderdate IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customerid) AS active_customers, count(*) AS order_count, cohort_size,
       active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
