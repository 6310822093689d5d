SELECT d::DATE AS date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, day(d)::INTEGER AS day
FROM (SELECT unnest(generate_series(DATE '2018-01-01', max(run_date), INTERVAL 1 DAY)) AS d FROM refresh_runs)
