SELECT batch_id, row_no, $quote_fields
FROM quote_batches
WHERE batch_id NOT IN (SELECT batch_id FROM quote_batches WHERE $longest_text > 255)
