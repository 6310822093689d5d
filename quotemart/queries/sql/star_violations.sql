WITH stage AS (
    SELECT id_pregao, $quote_fields FROM stage_quotes UNION ALL ($stage_append_batches)
), findings (table_name, column_name, problem, value, id_pregao) AS (
    SELECT 'dim_cod_bdi', 'cod_bdi', 'null_key', NULL::VARCHAR, id_pregao FROM stage WHERE cod_bdi IS NULL
    UNION ALL
    SELECT 'dim_tipo_mercado', 'tipo_mercado', 'null_key', NULL, id_pregao FROM stage WHERE tipo_mercado IS NULL
    UNION ALL
    SELECT 'dim_empresas', 'cod_negociacao', 'null_key', NULL, id_pregao FROM stage WHERE cod_negociacao IS NULL
    UNION ALL
    SELECT 'dim_papeis', 'especificacao_papel', 'null_key', NULL, id_pregao FROM stage WHERE especificacao_papel IS NULL
    UNION ALL
    SELECT 'fato_pregao', 'data_pregao', 'outside_calendar', data_pregao::VARCHAR, id_pregao
    FROM stage WHERE data_pregao NOT BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'
)
SELECT * EXCLUDE (id_pregao), count(*) AS n_rows, min(id_pregao) AS first_id FROM findings GROUP BY ALL
