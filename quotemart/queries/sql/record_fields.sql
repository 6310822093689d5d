SELECT file_id, line_no, field,
       substr(line, start, width) AS raw_text,
       nullif(trim(raw_text, ' ' || chr(9)), '') AS raw_value,
       CASE WHEN raw_value IS NULL THEN if(required, 'missing', NULL)
            WHEN kind = 'TEXT' THEN NULL
            WHEN kind = 'DATE' THEN if(
                regexp_full_match(raw_value, '[0-9]{8}') AND year(try_strptime(raw_value, '%Y%m%d')) > 0,
                NULL, 'not_a_date')
            WHEN NOT regexp_full_match(raw_value, '[0-9]+') THEN 'not_digits' END AS problem
FROM ($framed_lines), ($quote_layout) AS layout(field, start, width, kind, required)
WHERE NOT is_header AND NOT is_trailer
