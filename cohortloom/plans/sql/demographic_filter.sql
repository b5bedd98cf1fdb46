SELECT * EXCLUDE (anchor_year) RENAME (anchor_age AS age)
FROM $lab_feature_matrix
JOIN patients USING (subject_id)
WHERE anchor_age >= 0
