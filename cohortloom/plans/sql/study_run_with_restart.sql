WITH stored (table_name, patient, label) AS (
    SELECT 'patient_index', person_id, is_target FROM $patient_index
    UNION ALL SELECT 'target_labels', subject_id, target_ecg_afib FROM $target_labels
    UNION ALL SELECT 'tall_features', subject_id, NULL FROM $tall_features
    UNION ALL SELECT 'final_ml_matrix', person_id, target_ecg_afib FROM $described_persons
    UNION ALL SELECT 'p2_cohort_index', subject_id, NULL FROM $latest_admission_index
    UNION ALL SELECT 'p2_target_labels', subject_id, target_ecg_afib FROM $diagnosis_labels
    UNION ALL SELECT 'p2_tall_features', subject_id, NULL FROM $lookback_lab_features
    UNION ALL SELECT 'p2_final_ml_matrix', subject_id, target_ecg_afib FROM $lab_feature_matrix
    UNION ALL SELECT 'p2_filtered_ml_matrix', subject_id, target_ecg_afib FROM $demographic_filter
)
SELECT
    table_name,
    count(*) AS row_count,
    count(DISTINCT patient) AS patient_count,
    sum(label)::BIGINT AS case_count
FROM stored
GROUP BY table_name
