SELECT * EXCLUDE (hadm_id)
FROM $admission_lab_matrix
WHERE hadm_id IN (SELECT index_visit_id FROM $latest_admission_index)
