WITH marked AS (
    SELECT quote_lines.*, is_header, is_trailer, NOT (is_header OR is_trailer) AS is_record
    FROM quote_lines LEFT JOIN ($framed_lines) USING (file_id, line_no)
)
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (is_record IS NULL) AS n_blank,
       count(*) FILTER (is_record) AS n_records,
       count(*) FILTER (is_header AND line LIKE '00%') > 0 AS has_header,
       count(*) FILTER (is_trailer AND line LIKE '99%') > 0 AS has_trailer,
       count(*) FILTER (NOT is_record AND line LIKE '01%') AS lost_quotes,
       count(*) FILTER (is_record AND length(line) <> 245) AS n_wrong_length,
       count(*) FILTER (is_record) - count(DISTINCT line) FILTER (is_record) AS n_repeated
FROM marked
GROUP BY file_id
