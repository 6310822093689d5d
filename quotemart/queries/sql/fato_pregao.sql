SELECT id_pregao, cod_bdi, tipo_mercado, cod_negociacao, especificacao_papel, data_pregao,
       preco_melhor_oferta_compra, preco_melhor_oferta_venda, moeda_referencia, numero_negocios,
       preco_abertura, preco_maximo, preco_medio, preco_minimo, preco_ultimo_negocio, tipo_registro,
       volume_total_negociado
FROM ($keyed_quotes)
