SELECT * FROM ($fato_pregao)
WHERE cod_negociacao IN (SELECT cod_negociacao FROM stored_companies)
  AND especificacao_papel IN (SELECT especificacao_papel FROM stored_classes)
