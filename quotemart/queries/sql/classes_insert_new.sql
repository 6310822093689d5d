SELECT especificacao_papel, num_distribuicao_papel, cod_isin, false AS inserted FROM stored_classes
UNION ALL
SELECT especificacao_papel, num_distribuicao_papel, cod_isin, true
FROM quote_batches ANTI JOIN stored_classes USING (especificacao_papel)
WHERE especificacao_papel IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY especificacao_papel ORDER BY batch_id, row_no) = 1
