SELECT * FROM ($daily_quotes) ORDER BY total_negociacoes DESC, data_pregao NULLS LAST LIMIT 10
