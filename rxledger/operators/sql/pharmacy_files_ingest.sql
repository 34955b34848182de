-- One row per line of each raw pharmacy file after its header.
SELECT nullif(replace(CASE WHEN c LIKE '"%' THEN c[2:-2] ELSE c END, '""', '"'), '') AS chain,
       nullif(replace(CASE WHEN n LIKE '"%' THEN n[2:-2] ELSE n END, '""', '"'), '') AS npi,
       source_file
FROM (
    SELECT source_file,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),(.*)$', 1) AS c,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),(.*)$', 2) AS n
    FROM (SELECT source_file, unnest(string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10))[2:]) AS line FROM pharmacy_files)
    WHERE line <> ''
)
