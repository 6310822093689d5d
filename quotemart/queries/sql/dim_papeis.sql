SELECT especificacao_papel, num_distribuicao_papel, cod_isin
FROM stage_quotes
WHERE especificacao_papel IS NOT NULL
QUALIFY id_pregao = min(id_pregao) OVER (PARTITION BY especificacao_papel)
