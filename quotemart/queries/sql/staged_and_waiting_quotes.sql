SELECT $quote_fields FROM stage_quotes
UNION ALL
SELECT $quote_fields FROM quote_batches
