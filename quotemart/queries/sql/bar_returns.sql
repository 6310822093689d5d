SELECT *, ln(ratio) AS log_return
FROM (
    SELECT *, cents / lag(cents) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS ratio
    FROM ($daily_bars)
)
