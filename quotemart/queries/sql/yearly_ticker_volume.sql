SELECT cod_negociacao, year(data_pregao)::INTEGER AS year,
       sum(volume_total_negociado)::DECIMAL(38, 0) AS total_volume
FROM ($keyed_quotes)
GROUP BY ALL
