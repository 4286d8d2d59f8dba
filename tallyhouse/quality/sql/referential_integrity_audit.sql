-- uses: fact_keys
SELECT foreign_key, count(dimension) FILTER (member_key IS NULL) AS null_rows,
       count(member_key) FILTER (known) AS matched_rows, count(member_key) FILTER (NOT known) AS unmatched_rows,
       count(DISTINCT member_key) FILTER (NOT known) AS unmatched_keys,
       coalesce(sum(SalesAmount) FILTER (member_key IS NOT NULL AND NOT known), 0) AS unmatched_sales
FROM (VALUES ('CustomerID'), ('ProductID'), ('EmployeeID'), ('ShipperID'), ('OrderDateKey'), ('ShippedDateKey'))
     every_key (foreign_key)
LEFT JOIN fact_keys USING (foreign_key)
GROUP BY foreign_key
