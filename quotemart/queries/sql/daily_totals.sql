SELECT data_pregao, tipo_mercado, count(*) AS n_quotes,
       sum(coalesce(numero_negocios, 0))::DECIMAL(38, 0) AS total_trades,
       sum(coalesce(volume_total_negociado, 0))::DECIMAL(38, 0) AS total_volume,
       max(preco_maximo) AS highest_price
FROM stage_quotes
WHERE data_pregao IS NOT NULL
GROUP BY ALL
