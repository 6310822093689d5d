SELECT cod_isin, data_pregao, arg_max(preco_ultimo_negocio, id_pregao) AS spot
FROM stage_quotes
WHERE tipo_mercado = 10 AND preco_ultimo_negocio > 0 AND cod_isin IS NOT NULL AND data_pregao IS NOT NULL
GROUP BY ALL
