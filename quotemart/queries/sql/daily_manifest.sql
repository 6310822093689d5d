SELECT run_id, run_date,
       run_date - CASE isodow(run_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS trade_date,
       strftime(trade_date, 'COTAHIST_D%d%m%Y.ZIP') AS archive_name,
       strftime(trade_date, 'COTAHIST_D%d%m%Y.TXT') AS member_name
FROM refresh_runs
