SELECT especificacao_papel, max(preco_maximo) AS maior_preco_maximo FROM ($keyed_quotes) GROUP BY ALL
