WITH facts AS (
    SELECT *, if(year(data_pregao) BETWEEN 2018 AND 2023, data_pregao, NULL) AS calendar_day
    FROM ($fato_pregao)
)
SELECT id_pregao, cod_bdi, tipo_mercado, cod_negociacao, especificacao_papel, data_pregao,
       desc_cod_bdi, desc_tipo_mercado, nome_empresa, num_distribuicao_papel, cod_isin,
       year(calendar_day)::INTEGER AS year, quarter(calendar_day)::INTEGER AS quarter,
       (SELECT count(*) FROM facts WHERE data_pregao IS NOT DISTINCT FROM calendar_day)
           = (SELECT count(*) FROM stage_quotes) AS published
FROM facts
JOIN ($dim_empresas) USING (cod_negociacao)
JOIN ($dim_papeis) USING (especificacao_papel)
JOIN ($dim_cod_bdi) USING (cod_bdi)
JOIN ($dim_tipo_mercado) USING (tipo_mercado)
