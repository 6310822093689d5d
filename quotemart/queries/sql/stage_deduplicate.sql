SELECT min(id_pregao) AS id_pregao, $quote_fields, count(*) AS n_copies FROM stage_quotes GROUP BY ALL
