WITH versions AS (
    SELECT $quote_fields, false AS is_sent
    FROM stage_quotes
    QUALIFY row_number() OVER (PARTITION BY $quote_key ORDER BY id_pregao DESC) = 1
    UNION ALL
    SELECT $quote_fields, true
    FROM quote_batches
    QUALIFY row_number() OVER (PARTITION BY $quote_key ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT $quote_fields,
       CASE WHEN NOT is_sent OR count(*) OVER (PARTITION BY $quote_fields) = 2 THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY $quote_key) = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
WHERE data_pregao IS NOT NULL AND cod_negociacao IS NOT NULL AND tipo_mercado IS NOT NULL
QUALIFY is_sent = max(is_sent) OVER (PARTITION BY $quote_key)
