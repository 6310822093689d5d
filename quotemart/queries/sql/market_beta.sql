WITH returns AS (
    SELECT cod_negociacao, log_return AS y, median(log_return) OVER (PARTITION BY data_pregao) AS x
    FROM ($bar_returns)
    WHERE log_return IS NOT NULL
)
SELECT cod_negociacao, count(*) AS n_returns,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM returns
GROUP BY cod_negociacao
HAVING count(*) >= 20
