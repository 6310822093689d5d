WITH totals AS (
    SELECT year, tipo_mercado, cod_negociacao, sum(volume) AS total
    FROM ($dated_facts)
    GROUP BY ALL
    HAVING total > 0
),
ordered AS (
    SELECT *, row_number() OVER largest_first AS place, sum(total) OVER largest_first AS reached,
           sum(total) OVER (PARTITION BY year, tipo_mercado) AS whole
    FROM totals
    WINDOW largest_first AS (PARTITION BY year, tipo_mercado ORDER BY total DESC, cod_negociacao)
)
SELECT year, tipo_mercado, count(*) AS n_tickers, sum((total / whole) ** 2) AS herfindahl,
       sum(total / whole) FILTER (place <= 10) AS top_ten_share,
       min(place) FILTER (100 * reached >= 80 * whole) AS tickers_for_80
FROM ordered
GROUP BY ALL
