SELECT * EXCLUDE (nome_empresa),
       year(data_pregao)::INTEGER AS year,
       date_trunc('month', data_pregao)::DATE AS month_start,
       coalesce(numero_negocios, 0) AS trades,
       coalesce(volume_total_negociado, 0) AS volume
FROM ($keyed_quotes)
WHERE data_pregao IS NOT NULL
