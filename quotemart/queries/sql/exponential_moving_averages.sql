SELECT cod_negociacao, data_pregao, close_price,
       list_reduce(closes, lambda average, price: average + 2 / 13 * (price - average)) AS ema_12,
       list_reduce(closes, lambda average, price: average + 2 / 27 * (price - average)) AS ema_26
FROM (
    SELECT *, list(close_price::DOUBLE) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS closes
    FROM ($daily_bars)
)
