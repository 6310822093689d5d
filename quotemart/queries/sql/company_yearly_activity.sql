WITH yearly AS (
    SELECT nome_empresa, year, count(DISTINCT data_pregao) AS n_sessions,
           count(DISTINCT cod_negociacao) AS n_tickers,
           sum(trades)::DECIMAL(38, 0) AS total_trades, sum(volume)::DECIMAL(38, 0) AS total_volume
    FROM ($dated_facts) JOIN ($dim_empresas) USING (cod_negociacao)
    GROUP BY ALL
)
SELECT yearly.*,
       (yearly.total_volume - earlier.total_volume) / nullif(earlier.total_volume, 0) AS volume_growth
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.nome_empresa IS NOT DISTINCT FROM yearly.nome_empresa AND earlier.year = yearly.year - 1
