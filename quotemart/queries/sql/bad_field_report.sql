SELECT file_id, line_no, field, problem, raw_value FROM ($record_fields) WHERE problem IS NOT NULL
