SELECT year, cod_negociacao, nome_empresa, sum(volume)::DECIMAL(38, 0) AS total_volume,
       rank() OVER (PARTITION BY year ORDER BY sum(volume) DESC)::INTEGER AS ranking
FROM ($dated_facts) JOIN ($dim_empresas) USING (cod_negociacao)
GROUP BY year, cod_negociacao, nome_empresa
QUALIFY ranking <= 10
