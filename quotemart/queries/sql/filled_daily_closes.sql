WITH bars AS ($daily_bars),
lives AS (
    SELECT cod_negociacao, min(data_pregao) AS first_day, max(data_pregao) AS last_day FROM bars GROUP BY ALL
),
wanted AS (
    SELECT cod_negociacao, data_pregao
    FROM lives JOIN (SELECT DISTINCT data_pregao FROM bars) ON data_pregao BETWEEN first_day AND last_day
)
SELECT wanted.*, close_price, bars.data_pregao AS quote_date,
       (row_number() OVER (PARTITION BY id_pregao ORDER BY wanted.data_pregao) - 1)::INTEGER AS stale_sessions
FROM wanted
ASOF JOIN bars ON wanted.cod_negociacao = bars.cod_negociacao AND wanted.data_pregao >= bars.data_pregao
