SELECT run_id, feed_id, run_date, trade_date, archive_name, member_name,
       CASE WHEN landed_at IS NULL THEN 'missing'
            WHEN epoch_us(landed_at) > epoch_us(run_date + INTERVAL 22 HOUR) THEN 'late'
            ELSE 'on_time' END AS status
FROM (SELECT *, unnest((SELECT list(DISTINCT feed_id) FROM daily_archives)) AS feed_id FROM ($daily_manifest))
LEFT JOIN daily_archives USING (feed_id, archive_name)
