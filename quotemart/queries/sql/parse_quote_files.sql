WITH good_records AS (
    SELECT file_id, line_no, map(list(field), list(raw_value)) AS f
    FROM ($record_fields)
    GROUP BY file_id, line_no
    HAVING count(problem) = 0
)
SELECT file_id, line_no,
       f['tipo_registro']::BIGINT AS tipo_registro,
       strptime(f['data_pregao'], '%Y%m%d')::DATE AS data_pregao,
       f['cod_bdi']::BIGINT AS cod_bdi,
       f['cod_negociacao'] AS cod_negociacao,
       f['tipo_mercado']::BIGINT AS tipo_mercado,
       f['nome_empresa'] AS nome_empresa,
       f['especificacao_papel'] AS especificacao_papel,
       f['prazo_dias_merc_termo'] AS prazo_dias_merc_termo,
       f['moeda_referencia'] AS moeda_referencia,
       (f['preco_abertura']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_abertura,
       (f['preco_maximo']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_maximo,
       (f['preco_minimo']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_minimo,
       (f['preco_medio']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_medio,
       (f['preco_ultimo_negocio']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_ultimo_negocio,
       (f['preco_melhor_oferta_compra']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_melhor_oferta_compra,
       (f['preco_melhor_oferta_venda']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_melhor_oferta_venda,
       f['numero_negocios']::BIGINT AS numero_negocios,
       f['quantidade_papeis_negociados']::BIGINT AS quantidade_papeis_negociados,
       f['volume_total_negociado']::BIGINT // 100 AS volume_total_negociado,
       (f['preco_exercicio']::BIGINT * 0.01)::DECIMAL(13, 2) AS preco_exercicio,
       f['indicador_correcao_precos'] AS indicador_correcao_precos,
       f['data_vencimento'] AS data_vencimento,
       f['fator_cotacao']::BIGINT AS fator_cotacao,
       f['preco_exercicio_pontos']::BIGINT // 100 AS preco_exercicio_pontos,
       f['cod_isin'] AS cod_isin,
       f['num_distribuicao_papel']::BIGINT AS num_distribuicao_papel
FROM good_records
