SELECT file_id, line_no, line FROM ($framed_lines) WHERE NOT is_header
