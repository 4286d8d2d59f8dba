-- uses: fact_sales_current
WITH RECURSIVE chains (member, head, visited) AS (
    SELECT employeeid, employeeid, [employeeid] FROM main_employees
    UNION ALL
    SELECT member, manager.employeeid, list_append(visited, manager.employeeid)
    FROM chains
    JOIN main_employees staff ON staff.employeeid = head
    JOIN main_employees manager ON manager.employeeid = staff.reportsto
    WHERE NOT list_contains(visited, manager.employeeid)),
sold AS (SELECT EmployeeID AS member, sum(SalesAmount) AS sales FROM fact_sales_current GROUP BY EmployeeID)
SELECT head AS employeeid, count(*) AS team_size, max(len(visited) - 1)::INT AS team_depth,
       coalesce(sum(sales) FILTER (member = head), 0)::DOUBLE AS own_sales,
       coalesce(sum(sales), 0)::DOUBLE AS team_sales
FROM chains LEFT JOIN sold USING (member)
GROUP BY head
