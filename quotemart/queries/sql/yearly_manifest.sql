SELECT feed_id, year::INTEGER AS year,
       'COTAHIST_A' || year || '.ZIP' AS archive_name, 'COTAHIST_A' || year || '.TXT' AS member_name
FROM (SELECT feed_id, unnest(range(2018, 2024)) AS year FROM (SELECT DISTINCT feed_id FROM yearly_archives))
