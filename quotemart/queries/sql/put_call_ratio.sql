WITH series AS (
    SELECT *, coalesce(volume_total_negociado, 0) AS volume
    FROM stage_quotes
    WHERE tipo_mercado IN (70, 80) AND cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
      AND cod_isin IS NOT NULL
    QUALIFY id_pregao = max(id_pregao) OVER (PARTITION BY cod_negociacao, tipo_mercado, data_pregao)
)
SELECT cod_isin, data_pregao,
       count(*) FILTER (tipo_mercado = 70) AS n_calls, count(*) FILTER (tipo_mercado = 80) AS n_puts,
       sum(if(tipo_mercado = 70, volume, 0))::DECIMAL(38, 0) AS call_volume,
       sum(if(tipo_mercado = 80, volume, 0))::DECIMAL(38, 0) AS put_volume,
       put_volume / nullif(call_volume, 0) AS put_call_ratio
FROM series
GROUP BY cod_isin, data_pregao
