WITH pauses AS (
    SELECT *,
           data_pregao - lag(data_pregao) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS pause
    FROM stage_quotes
    WHERE cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
),
numbered AS (
    SELECT *, count(if(pause > 7, 1, NULL)) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS spell
    FROM pauses
)
SELECT cod_negociacao, min(data_pregao) AS first_date, max(data_pregao) AS last_date, count(*) AS n_quotes,
       sum(coalesce(volume_total_negociado, 0))::DECIMAL(38, 0) AS total_volume
FROM numbered
GROUP BY cod_negociacao, spell
