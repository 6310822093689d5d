WITH bars AS (
    SELECT *, year(data_pregao)::INTEGER AS year,
           preco_melhor_oferta_compra AS bid, preco_melhor_oferta_venda AS ask
    FROM ($daily_bars)
),
years AS (SELECT year, count(DISTINCT data_pregao) AS all_sessions FROM bars GROUP BY year)
SELECT cod_negociacao, year, count(*) AS n_sessions, count(*) / any_value(all_sessions) AS presence,
       median(volume_total_negociado::DOUBLE) AS median_volume,
       median((ask - bid) / ((ask + bid) / 2)) FILTER (bid > 0 AND ask >= bid) AS median_spread
FROM bars JOIN years USING (year)
GROUP BY ALL
