SELECT cod_negociacao, data_pregao, id_pregao, tipo_mercado, nome_empresa, preco_ultimo_negocio,
       volume_total_negociado
FROM stage_quotes
WHERE cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL AND preco_ultimo_negocio > 0
QUALIFY row_number() OVER (PARTITION BY cod_negociacao ORDER BY data_pregao DESC, id_pregao DESC) = 1
