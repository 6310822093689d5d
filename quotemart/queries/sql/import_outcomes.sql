WITH imported AS (
    SELECT unnest([1, 2]) AS import_no, id_pregao, $text_fields FROM stage_quotes
    UNION ALL
    SELECT 2, (SELECT coalesce(max(id_pregao), 0) FROM stage_quotes) + row_number() OVER (ORDER BY batch_id, row_no),
           $text_fields
    FROM quote_batches
), padded AS (
    FROM imported UNION ALL BY NAME SELECT unnest([1, 2]) AS import_no
), described AS (
    SELECT import_no, column_name, max(length(text))::INTEGER AS max_length,
           count(*) FILTER (length(text) > 255) AS n_too_long, min(id_pregao) FILTER (length(text) > 255) AS first_id,
           count(id_pregao) AS n_rows
    FROM padded UNPIVOT INCLUDE NULLS (text FOR column_name IN ($text_fields))
    GROUP BY ALL
), judged AS (
    SELECT *, sum(n_too_long) OVER (PARTITION BY import_no) = 0 AS accepted FROM described
)
SELECT * EXCLUDE (n_rows), max(if(accepted, n_rows, 0)) OVER (ORDER BY import_no) AS stage_rows FROM judged
