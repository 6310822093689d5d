SELECT nome_empresa, year(data_pregao)::INTEGER AS year, count(*) AS n_quotes
FROM ($fato_pregao) JOIN ($dim_empresas) USING (cod_negociacao)
GROUP BY ALL
