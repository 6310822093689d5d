WITH closes AS (
    SELECT cod_negociacao, year(data_pregao) * 12 + month(data_pregao) - 1 AS month,
           arg_max(cents, data_pregao)::HUGEINT AS close
    FROM ($daily_bars)
    GROUP BY ALL
), candidates AS (
    SELECT one.month + 1 AS held_in, coalesce(now.close / one.close, 1) AS ratio,
           count(*) OVER (PARTITION BY one.month) AS n,
           row_number() OVER (
               PARTITION BY one.month
               ORDER BY two.close * 10000000000000 // thirteen.close,
                        two.close * 10000000000000 % thirteen.close * 10000000000000 // thirteen.close,
                        one.cod_negociacao
           ) - 1 AS position
    FROM closes one
    JOIN closes two ON two.cod_negociacao = one.cod_negociacao AND two.month = one.month - 1
    JOIN closes thirteen ON thirteen.cod_negociacao = one.cod_negociacao AND thirteen.month = one.month - 12
    LEFT JOIN closes now ON now.cod_negociacao = one.cod_negociacao AND now.month = one.month + 1
    WHERE one.month < (SELECT max(month) FROM closes)
), portfolios AS (
    SELECT make_date(held_in // 12, held_in % 12 + 1, 1) AS month_start, (1 + 5 * position // n)::INTEGER AS quintile,
           count(*) AS n_tickers, avg(ratio) AS mean_ratio
    FROM candidates
    WHERE n >= 5
    GROUP BY ALL
)
SELECT *, product(mean_ratio) OVER (PARTITION BY quintile ORDER BY month_start) AS wealth FROM portfolios
