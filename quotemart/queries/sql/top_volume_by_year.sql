WITH winners AS (
    SELECT * FROM ($yearly_ticker_volume)
    QUALIFY total_volume IS NOT DISTINCT FROM
            first_value(total_volume) OVER (PARTITION BY year ORDER BY total_volume DESC NULLS FIRST)
)
SELECT nome_empresa, cod_negociacao, year::VARCHAR AS ano_formatado, total_volume
FROM winners JOIN ($dim_empresas) USING (cod_negociacao)
ORDER BY year NULLS LAST, cod_negociacao
