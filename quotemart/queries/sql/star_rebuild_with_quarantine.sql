WITH quotes AS (
    SELECT id_pregao, $quote_fields FROM stage_quotes
    UNION ALL
    SELECT (SELECT coalesce(max(id_pregao), 0) FROM stage_quotes)
               + row_number() OVER (ORDER BY batch_id, row_no),
           $quote_fields
    FROM quote_batches
),
judged AS (
    SELECT *,
           CASE WHEN cod_bdi IS NULL OR tipo_mercado IS NULL OR cod_negociacao IS NULL
                     OR especificacao_papel IS NULL THEN 'null_key'
                WHEN data_pregao NOT BETWEEN DATE '2018-01-01' AND DATE '2024-01-15' THEN 'outside_calendar'
                WHEN $longest_text > 255 THEN 'too_long'
                ELSE 'loaded' END AS outcome
    FROM quotes
)
SELECT id_pregao, cod_negociacao, data_pregao, outcome,
       first_value(if(outcome = 'loaded', nome_empresa, NULL))
           OVER (PARTITION BY outcome, cod_negociacao ORDER BY id_pregao) AS nome_empresa
FROM judged
