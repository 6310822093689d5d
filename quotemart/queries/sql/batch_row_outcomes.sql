SELECT DISTINCT batch_id, row_no, quotes.cod_negociacao, data_pregao,
       CASE WHEN cod_bdi IS NULL OR tipo_mercado IS NULL OR quotes.cod_negociacao IS NULL
                 OR quotes.especificacao_papel IS NULL THEN 'null_key'
            WHEN data_pregao NOT BETWEEN DATE '2018-01-01' AND DATE '2024-01-15' THEN 'outside_calendar'
            WHEN companies.cod_negociacao IS NULL THEN 'unknown_ticker'
            WHEN classes.especificacao_papel IS NULL THEN 'unknown_class'
            ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', companies.nome_empresa, NULL) AS nome_empresa
FROM quote_batches AS quotes
LEFT JOIN stored_companies AS companies ON companies.cod_negociacao = quotes.cod_negociacao
LEFT JOIN stored_classes AS classes ON classes.especificacao_papel = quotes.especificacao_papel
