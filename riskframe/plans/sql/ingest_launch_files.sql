-- Files are cut into fields, each with the comma or line end after it; line ends then delimit records.
WITH decoded AS (
    SELECT file_id, array_to_string(list_transform(
        regexp_extract_all(hex(content), '([0-7].)+|(C[2-9A-F]|D.)[89AB].|E.([89AB].){0,2}|F[0-4]([89AB].){0,3}|..'),
        lambda bytes: if(hex(decode(unhex(bytes), 'replace')) = bytes, decode(unhex(bytes), 'replace'), chr(65533))), '') AS text
    FROM launch_files
), cut AS (
    SELECT file_id,
        regexp_extract_all(regexp_replace(text, '^\x{feff}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM decoded
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM cut
), fields AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), records AS (
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INTEGER AS record_no,
        list(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) ORDER BY token_no) AS cells
    FROM fields
    GROUP BY file_id, line_no
    HAVING count(*) > 1 OR min(field) <> ''
), named AS (
    SELECT r.file_id, r.record_no,
        list_transform(h.cells, lambda name: replace(lower(trim(name)), ' ', '_')) AS names,
        list_transform(r.cells, lambda cell:
            CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None') THEN cell END) AS cells
    FROM records r
    JOIN records h ON h.file_id = r.file_id AND h.record_no = 0 AND r.record_no > 0
)
SELECT file_id, record_no,
    CASE WHEN regexp_full_match(cells[1], '\s*[+-]?\d+\s*') THEN try_cast(cells[1] AS BIGINT) END AS launch_id,
    cells[list_position(names, 'company_name')] AS company_name,
    cells[list_position(names, 'location')] AS location,
    cells[list_position(names, 'datum')] AS datum,
    cells[list_position(names, 'detail')] AS detail,
    cells[list_position(names, 'status_rocket')] AS status_rocket,
    cells[list_position(names, 'rocket')] AS rocket,
    cells[list_position(names, 'status_mission')] AS status_mission
FROM named
