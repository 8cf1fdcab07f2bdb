WITH header AS (
    SELECT string_split(mode(line_text), ',') AS names FROM export_lines WHERE line_no = 1
),
-- An unclosed quote runs to the end of its line.
lines AS (
    SELECT regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS fields
    FROM export_lines
    WHERE line_no > 1 AND line_text != ''
),
fields AS (
    SELECT generate_subscripts(fields, 1) - 1 AS position,
           nullif(regexp_replace(unnest(fields), '^"(.*)"$', '\1'), '') AS field
    FROM lines
)
SELECT CAST(position AS INT) AS position, column_name,
       CASE WHEN count(field) = 0 OR count(try_cast(field AS DOUBLE)) < count(field) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'double'
            WHEN count(try_cast(field AS INT)) = count(field) THEN 'int'
            WHEN count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
            ELSE 'double'
       END AS data_type,
       (SELECT count(*) FROM lines) AS n_rows,
       (SELECT count(*) FROM lines) - count(field) AS n_null
FROM (SELECT generate_subscripts(names, 1) - 1 AS position, unnest(names) AS column_name FROM header)
LEFT JOIN fields USING (position)
GROUP BY position, column_name
