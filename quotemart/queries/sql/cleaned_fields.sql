PIVOT ($record_fields) ON field IN ($quote_fields) USING first(raw_value) GROUP BY file_id, line_no
