FROM (SELECT person_id, is_target FROM $patient_index) AS labels (subject_id, target_ecg_afib)
