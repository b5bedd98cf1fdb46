FROM $vocabulary_fields ANTI JOIN $vocabulary_line_faults USING (file_id, line_no)
