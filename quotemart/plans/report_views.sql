CREATE OR REPLACE TEMPORARY VIEW top_volume_by_year AS
WITH totals AS (
    SELECT cod_negociacao, year(data_pregao) AS year, sum(CAST(volume_total_negociado AS decimal(28,0))) AS total_volume
    FROM fato_pregao GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY total_volume DESC NULLS FIRST) AS ranking FROM totals
)
SELECT nome_empresa, cod_negociacao, string(year) AS ano_formatado, total_volume
FROM ranked JOIN dim_empresas USING (cod_negociacao)
WHERE ranking = 1
ORDER BY year NULLS LAST, cod_negociacao;

CREATE OR REPLACE TEMPORARY VIEW top_companies_by_sessions AS
WITH years AS (
    SELECT nome_empresa, count(*) AS n_quotes,
           row_number() OVER (PARTITION BY nome_empresa ORDER BY count(*) DESC) AS place
    FROM fato_pregao JOIN dim_empresas USING (cod_negociacao)
    GROUP BY nome_empresa, year(data_pregao)
)
SELECT nome_empresa, sum(n_quotes) AS total_pregoes FROM years WHERE place <= 5
GROUP BY ALL ORDER BY total_pregoes DESC, nome_empresa NULLS LAST LIMIT 5;

CREATE OR REPLACE TEMPORARY VIEW quotes_per_company AS
SELECT nome_empresa, count(*) AS total_negociacoes FROM fato_pregao JOIN dim_empresas USING (cod_negociacao)
GROUP BY ALL ORDER BY total_negociacoes DESC, nome_empresa NULLS LAST;

CREATE OR REPLACE TEMPORARY VIEW highest_price_class AS
SELECT especificacao_papel, max(preco_maximo) AS maior_preco_maximo FROM fato_pregao
GROUP BY ALL ORDER BY maior_preco_maximo DESC NULLS FIRST, especificacao_papel LIMIT 1;

CREATE OR REPLACE TEMPORARY VIEW busiest_days AS
SELECT data_pregao, count(*) AS total_negociacoes FROM fato_pregao
GROUP BY ALL ORDER BY total_negociacoes DESC, data_pregao NULLS LAST LIMIT 10;
