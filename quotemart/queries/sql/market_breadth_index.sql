SELECT data_pregao, count(*) FILTER (ratio > 1) AS advancing, count(*) FILTER (ratio < 1) AS declining,
       count(*) FILTER (ratio = 1) AS unchanged, median(ratio) AS median_ratio,
       100 * product(median(ratio)) OVER (ORDER BY data_pregao) AS index_level
FROM ($bar_returns)
WHERE ratio IS NOT NULL
GROUP BY data_pregao
