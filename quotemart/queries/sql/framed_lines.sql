SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       line_no = max(line_no) OVER (PARTITION BY file_id) AS is_trailer
FROM quote_lines
WHERE trim(line, ' ' || chr(9)) <> ''
