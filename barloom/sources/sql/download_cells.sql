-- The cells of every non-blank line of every download, the header as line 0.
WITH texts AS (
    SELECT *, [l FOR l IN regexp_split_to_array(payload, '\r?\n') IF trim(l) <> ''] AS lines
    FROM equity_downloads
), cut AS (
    SELECT * EXCLUDE (payload, lines),
           [[trim(c, '"') FOR c IN regexp_extract_all(',' || l, ',("[^"]*"|[^,]*)', 1)]
               FOR l IN lines] AS lines
    FROM texts
)
SELECT * EXCLUDE (lines),
       [lower(regexp_replace(h, '^\(''([^'']*)''.*$', '\1')) FOR h IN lines[1]] AS header,
       generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS c
FROM cut
