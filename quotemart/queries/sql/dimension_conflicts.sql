WITH offered (dimension, key_value, id_pregao, value) AS (
    SELECT 'dim_empresas', cod_negociacao, id_pregao, [nome_empresa] FROM stage_quotes
    UNION ALL
    SELECT 'dim_papeis', especificacao_papel, id_pregao, [num_distribuicao_papel::VARCHAR, cod_isin]
    FROM stage_quotes
),
judged AS (
    SELECT *, value IS DISTINCT FROM
              first_value(value) OVER (PARTITION BY dimension, key_value ORDER BY id_pregao) AS is_overruled
    FROM offered
    WHERE key_value IS NOT NULL
)
SELECT dimension, key_value, count(DISTINCT value) AS n_variants, count(*) AS n_rows,
       count(*) FILTER (is_overruled) AS n_overruled,
       min(id_pregao) FILTER (is_overruled) AS first_overruled_id
FROM judged
GROUP BY ALL
HAVING n_variants > 1
