WITH dated AS (
    SELECT *, data_pregao < max(data_pregao) OVER (ORDER BY id_pregao) AS is_late,
           row_number() OVER (PARTITION BY $quote_fields) = 1 AS is_first_copy
    FROM stage_quotes
    WHERE data_pregao IS NOT NULL
),
weekdays AS (
    SELECT d::DATE AS data_pregao
    FROM generate_series(DATE '2018-01-01', DATE '2023-12-28', INTERVAL 1 DAY) AS days(d)
    WHERE isodow(d) <= 5
)
SELECT data_pregao, count(id_pregao) AS n_rows, count(*) FILTER (is_first_copy) AS n_distinct,
       count(*) FILTER (is_late) AS n_late,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows >= 2 * n_distinct THEN 'repeated' ELSE 'loaded' END
           AS status
FROM dated FULL JOIN weekdays USING (data_pregao)
GROUP BY data_pregao
