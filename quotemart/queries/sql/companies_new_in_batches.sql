SELECT cod_negociacao, nome_empresa, batch_id, row_no
FROM quote_batches ANTI JOIN stored_companies USING (cod_negociacao)
WHERE cod_negociacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_negociacao ORDER BY batch_id, row_no) = 1
