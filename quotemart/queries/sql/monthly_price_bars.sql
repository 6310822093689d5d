SELECT cod_negociacao, date_trunc('month', data_pregao)::DATE AS month_start, count(*) AS n_sessions,
       first(preco_abertura ORDER BY data_pregao) FILTER (preco_abertura IS NOT NULL) AS open_price,
       max(preco_maximo) AS high_price, min(preco_minimo) AS low_price,
       last(close_price ORDER BY data_pregao) AS close_price,
       sum(coalesce(volume_total_negociado, 0))::DECIMAL(38, 0) AS total_volume
FROM ($daily_bars)
GROUP BY ALL
