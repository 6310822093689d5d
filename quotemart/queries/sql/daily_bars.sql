SELECT *, preco_ultimo_negocio AS close_price, (preco_ultimo_negocio * 100)::BIGINT AS cents
FROM stage_quotes
WHERE tipo_mercado = 10 AND cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
  AND preco_ultimo_negocio > 0
QUALIFY id_pregao = max(id_pregao) OVER (PARTITION BY cod_negociacao, data_pregao)
