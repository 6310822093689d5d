SELECT * FROM stage_quotes
WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
  AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
