SELECT * EXCLUDE (file_id, line_no) FROM $concept_lines
