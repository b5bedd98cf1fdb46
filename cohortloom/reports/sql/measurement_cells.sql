SELECT person_id, target_ecg_afib = 1 AS is_case, feature_name, feature_value
FROM $omop_matrix_build
WHERE starts_with(feature_name, 'measurement_')
