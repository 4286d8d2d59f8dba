-- uses: cleaned_customers
WITH RECURSIVE records AS (SELECT source || ':' || record_key AS record_id, * FROM cleaned_customers),
links AS (
    SELECT a.record_id, b.record_id AS other FROM records a JOIN records b USING (clean_name, clean_city)
    UNION
    SELECT a.record_id, b.record_id FROM records a JOIN records b USING (digits)
    WHERE length(digits) >= 7 AND trim(digits, '0') != ''),
reached (record_id, other) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT reached.record_id, links.other FROM reached JOIN links ON links.record_id = reached.other)
SELECT record_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY record_id
