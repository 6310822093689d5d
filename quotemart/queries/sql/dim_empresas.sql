SELECT cod_negociacao, nome_empresa
FROM stage_quotes
WHERE cod_negociacao IS NOT NULL
QUALIFY id_pregao = min(id_pregao) OVER (PARTITION BY cod_negociacao)
