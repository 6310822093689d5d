WITH forwards AS (
    SELECT * FROM stage_quotes
    WHERE tipo_mercado = 30 AND preco_medio > 0 AND cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
      AND prazo_dias_merc_termo IS NOT NULL
    QUALIFY id_pregao = max(id_pregao) OVER (PARTITION BY cod_negociacao, data_pregao, prazo_dias_merc_termo)
)
SELECT date_trunc('month', data_pregao)::DATE AS month_start, prazo_dias_merc_termo, count(*) AS n_quotes,
       avg(preco_medio / spot) AS mean_ratio, min(preco_medio / spot) AS min_ratio,
       max(preco_medio / spot) AS max_ratio
FROM forwards JOIN ($spot_prices) USING (cod_isin, data_pregao)
GROUP BY ALL
