-- uses: cleaned_customers
-- DuckDB counts edits in bytes, so the characters of each pair are first renumbered into single bytes.
WITH same_city AS (
    SELECT b.record_key::BIGINT AS branch_id, m.record_key AS customerid,
           string_split(b.clean_name, '') AS branch_name, string_split(m.clean_name, '') AS main_name,
           list_sort(list_distinct(branch_name || main_name)) AS alphabet
    FROM cleaned_customers b JOIN cleaned_customers m USING (clean_city)
    WHERE b.source = 'branch' AND m.source = 'main' AND levenshtein(b.clean_name, m.clean_name) <= 8),
measured AS (
    SELECT branch_id, customerid, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN branch_name], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN main_name], ''))::INT AS distance
    FROM same_city)
SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY distance, customerid) = 1 AS is_best
FROM measured WHERE distance <= 2
