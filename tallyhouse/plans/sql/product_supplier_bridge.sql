WITH pieces AS (SELECT id, unnest(string_split(supplier_ids, ';')) AS piece FROM branch_products),
links AS (
    SELECT DISTINCT id AS product_id, try_cast(piece AS BIGINT) AS supplier_id
    FROM pieces WHERE regexp_full_match(trim(piece, ' '), '[0-9]{1,18}')),
suppliers AS (SELECT DISTINCT id, company FROM branch_contacts WHERE kind = 'supplier')
SELECT product_id, supplier_id, id IS NOT NULL AS known, company AS supplier_company,
       1 / count(*) OVER (PARTITION BY product_id) AS weight
FROM links LEFT JOIN suppliers ON id = supplier_id
