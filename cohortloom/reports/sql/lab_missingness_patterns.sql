SELECT
    *,
    100 * patient_count / sum(patient_count) OVER (PARTITION BY target_ecg_afib) AS percent_of_label
FROM (
    SELECT
        target_ecg_afib,
        mchc IS NOT NULL AS has_mchc,
        rdw IS NOT NULL AS has_rdw,
        urea_nitrogen IS NOT NULL AS has_urea_nitrogen,
        white_blood_cells IS NOT NULL AS has_white_blood_cells,
        count(*) AS patient_count
    FROM $lab_feature_matrix
    GROUP BY ALL
)
