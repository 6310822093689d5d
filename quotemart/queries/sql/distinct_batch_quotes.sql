SELECT DISTINCT $quote_fields FROM quote_batches
