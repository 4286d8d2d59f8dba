-- uses: current_orders
WITH spans AS (
    SELECT orderdate::DATE AS placed, shippeddate::DATE AS shipped, requireddate::DATE AS required
    FROM current_orders WHERE orderdate IS NOT NULL AND (shippeddate::DATE < orderdate::DATE) IS NOT TRUE),
calendar AS (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS calendar_day FROM spans)
SELECT calendar_day, count(*) FILTER (placed = calendar_day) AS placed_orders,
       count(*) FILTER (shipped = calendar_day) AS shipped_orders,
       count(placed) FILTER (shipped IS DISTINCT FROM calendar_day) AS open_orders,
       count(*) FILTER (shipped IS DISTINCT FROM calendar_day AND required < calendar_day) AS overdue_orders
FROM calendar LEFT JOIN spans ON calendar_day BETWEEN placed AND coalesce(shipped, DATE '9999-12-31')
GROUP BY calendar_day
