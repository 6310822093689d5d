SELECT cod_negociacao, data_pregao, ln(volume_total_negociado) AS actual, lag(actual) OVER history AS baseline
FROM ($daily_bars)
WHERE volume_total_negociado > 0
WINDOW history AS (PARTITION BY cod_negociacao ORDER BY data_pregao)
QUALIFY row_number() OVER history > 5 AND year(data_pregao) >= 2023
