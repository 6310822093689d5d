WITH bars AS ($bar_returns),
leaders AS (
    SELECT cod_negociacao FROM bars
    GROUP BY cod_negociacao
    ORDER BY sum(coalesce(volume_total_negociado, 0)) DESC, cod_negociacao
    LIMIT 20
),
pairs AS (
    SELECT own.cod_negociacao, other.cod_negociacao AS leader, own.log_return AS x, other.log_return AS y
    FROM bars AS own JOIN (bars JOIN leaders USING (cod_negociacao)) AS other USING (data_pregao)
)
SELECT cod_negociacao, leader, count(*) AS n_days,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
WHERE cod_negociacao <> leader AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
