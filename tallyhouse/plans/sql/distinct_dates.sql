-- uses: union_sources
SELECT DISTINCT moment::DATE AS "Date"
FROM (SELECT unnest([orderdate, requireddate, shippeddate]) AS moment FROM union_sources)
WHERE moment IS NOT NULL
