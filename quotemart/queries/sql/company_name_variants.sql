SELECT cod_negociacao, nome_empresa, count(*) AS n_rows, min(id_pregao) AS first_id
FROM stage_quotes
WHERE cod_negociacao IS NOT NULL
GROUP BY ALL
