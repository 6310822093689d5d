SELECT * FROM ($highest_prices) ORDER BY maior_preco_maximo DESC NULLS FIRST, especificacao_papel LIMIT 1
