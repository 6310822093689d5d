SELECT year, cod_bdi, desc_cod_bdi, count(*) AS n_quotes, sum(volume)::DECIMAL(38, 0) AS total_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY year), 0) AS volume_share
FROM ($dated_facts) JOIN ($dim_cod_bdi) USING (cod_bdi)
GROUP BY year, cod_bdi, desc_cod_bdi
