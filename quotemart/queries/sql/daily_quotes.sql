SELECT data_pregao, count(*) AS total_negociacoes FROM ($keyed_quotes) GROUP BY ALL
