WITH bars AS (
    SELECT *, max(cents) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS peak FROM ($daily_bars)
),
troughs AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (
        PARTITION BY cod_negociacao
        ORDER BY cents::HUGEINT * 10000000000000000000000000 // peak, data_pregao) = 1
)
SELECT t.cod_negociacao, 1 - t.cents / t.peak AS max_drawdown,
       min(high.data_pregao) AS peak_date,
       if(t.cents < t.peak, t.data_pregao, NULL) AS trough_date,
       min(high.data_pregao) FILTER (high.data_pregao > t.data_pregao) AS recovery_date
FROM troughs AS t
LEFT JOIN bars AS high ON high.cod_negociacao = t.cod_negociacao AND high.cents >= t.peak AND t.cents < t.peak
GROUP BY ALL
