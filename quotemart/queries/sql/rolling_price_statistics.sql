SELECT cod_negociacao, data_pregao,
       if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS average_20,
       if(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent * sqrt(252), NULL)
           AS volatility_20,
       max(close_price) OVER weeks AS high_52w, min(close_price) OVER weeks AS low_52w
FROM ($bar_returns)
WINDOW recent AS (PARTITION BY cod_negociacao ORDER BY data_pregao ROWS 19 PRECEDING),
       weeks AS (PARTITION BY cod_negociacao ORDER BY data_pregao RANGE INTERVAL 363 DAY PRECEDING)
