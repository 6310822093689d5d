WITH names AS (
    SELECT cod_negociacao, data_pregao, arg_max(nome_empresa, id_pregao) AS nome_empresa
    FROM stage_quotes
    WHERE cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL AND nome_empresa IS NOT NULL
    GROUP BY cod_negociacao, data_pregao
),
changes AS (
    SELECT *, nome_empresa IS DISTINCT FROM lag(nome_empresa) OVER history AS is_new,
           lead(data_pregao) OVER history AS next_date
    FROM names
    WINDOW history AS (PARTITION BY cod_negociacao ORDER BY data_pregao)
),
numbered AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao)::INTEGER AS version
    FROM changes
)
SELECT cod_negociacao, version, nome_empresa, min(data_pregao) AS valid_from,
       last(next_date ORDER BY data_pregao) AS valid_to, count(*) AS sessions
FROM numbered
GROUP BY ALL
