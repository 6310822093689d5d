SELECT batch_id, column_name, count(*) AS n_rows, max(length(text))::INTEGER AS max_length
FROM (UNPIVOT quote_batches ON $text_fields INTO NAME column_name VALUE text)
WHERE length(text) > 255
GROUP BY ALL
