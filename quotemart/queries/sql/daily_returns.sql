SELECT cod_negociacao, data_pregao, close_price,
       (data_pregao - lag(data_pregao) OVER history)::INTEGER AS gap_days,
       ratio - 1 AS daily_return, cents / first_value(cents) OVER history AS growth
FROM ($bar_returns)
WINDOW history AS (PARTITION BY cod_negociacao ORDER BY data_pregao)
