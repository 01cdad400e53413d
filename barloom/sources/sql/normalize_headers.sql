SELECT download_id, generate_subscripts(c, 1) AS column_no, unnest(c) AS header,
       unnest(header) AS name
FROM {{download_cells}}
WHERE line_no = 0
