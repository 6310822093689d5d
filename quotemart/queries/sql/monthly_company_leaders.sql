WITH ranked AS (
    SELECT month_start, nome_empresa, sum(volume)::DECIMAL(38, 0) AS total_volume,
           rank() OVER (PARTITION BY month_start ORDER BY sum(volume) DESC)::INTEGER AS ranking
    FROM ($dated_facts) JOIN ($dim_empresas) USING (cod_negociacao)
    WHERE nome_empresa IS NOT NULL
    GROUP BY month_start, nome_empresa
)
SELECT ranked.*, earlier.ranking AS previous_ranking
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.nome_empresa = ranked.nome_empresa
   AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.ranking <= 10
