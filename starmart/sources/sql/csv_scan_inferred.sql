WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM landing_lines
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
),
cells AS (
    SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS cell,
        generate_subscripts(fields, 1)::INT AS column_no
    FROM split
)
SELECT h.file_name, h.column_no, h.cell AS column_name, count(v.cell) AS filled_values,
    CASE
        WHEN bool_and(lower(v.cell) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(v.cell, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(v.cell) > 0 THEN 'string'
    END AS inferred_type
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND cell <> '') v
    USING (file_name, width, column_no)
GROUP BY h.file_name, h.column_no, h.cell
