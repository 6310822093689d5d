SELECT (SELECT coalesce(max(id_pregao), 0) FROM stage_quotes)
           + row_number() OVER (ORDER BY batch_id, row_no) AS id_pregao,
       $quote_fields
FROM ($fitting_batches)
