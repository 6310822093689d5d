WITH quotes AS ($staged_and_waiting_quotes),
orphans (column_name, value) AS (
    SELECT 'cod_negociacao', cod_negociacao FROM quotes ANTI JOIN stored_companies USING (cod_negociacao)
    UNION ALL
    SELECT 'especificacao_papel', especificacao_papel
    FROM quotes ANTI JOIN stored_classes USING (especificacao_papel)
    UNION ALL
    SELECT 'cod_bdi', cod_bdi::VARCHAR FROM quotes ANTI JOIN stage_quotes USING (cod_bdi)
    UNION ALL
    SELECT 'tipo_mercado', tipo_mercado::VARCHAR FROM quotes ANTI JOIN stage_quotes USING (tipo_mercado)
    UNION ALL
    SELECT 'data_pregao', data_pregao::VARCHAR
    FROM quotes WHERE data_pregao NOT BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'
)
SELECT column_name, value, count(*) AS n_rows FROM orphans WHERE value IS NOT NULL GROUP BY ALL
