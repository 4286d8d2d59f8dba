WITH patterns(rank, kind, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
           (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
           (3, 'card', '[0-9]([ -]?[0-9])+'),
           (4, 'phone', '\+[0-9][ ().0-9-]+[0-9]')
), pieces AS (
    SELECT doc_id, rank, kind, regexp_extract_all(text, pattern) AS matches, regexp_split_to_array(text, pattern) AS gaps
    FROM documents, patterns
), located AS (
    SELECT *, regexp_extract_all(found, '[0-9]')::INT[] AS digits,
           sum(length(gap) + length(found)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM (SELECT doc_id, rank, kind, unnest(matches) AS found, unnest(gaps[:len(matches)]) AS gap,
                 generate_subscripts(matches, 1) AS place
          FROM pieces)
), spans AS (
    SELECT * FROM located
    WHERE CASE kind
        WHEN 'ip' THEN list_max([part::DOUBLE FOR part IN regexp_extract_all(found, '[0-9]{1,300}')]) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 16 AND 19 AND list_sum(list_transform(
            list_reverse(digits), lambda digit, place: if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5))) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 8 AND 15
        ELSE true END
)
SELECT doc_id, count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
       count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
       sha256(coalesce(string_agg(kind || ':' || (stop - length(found)) || ':' || stop, ',' ORDER BY rank, stop), ''))
           AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
