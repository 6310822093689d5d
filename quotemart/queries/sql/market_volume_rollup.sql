SELECT (4 - bit_count(grouping(tipo_mercado, year, quarter, month)))::INTEGER AS level,
       tipo_mercado, year, quarter, month, count(*) AS n_quotes, count(DISTINCT cod_negociacao) AS n_tickers,
       sum(trades)::DECIMAL(38, 0) AS total_trades, sum(volume)::DECIMAL(38, 0) AS total_volume
FROM (
    SELECT *, quarter(data_pregao)::INTEGER AS quarter, month(data_pregao)::INTEGER AS month
    FROM ($dated_facts)
)
GROUP BY ROLLUP (tipo_mercado, year, quarter, month)
HAVING count(*) > 0
