WITH anchors AS (
    SELECT
        subject_id,
        coalesce(min(billed_at), max(index_date)) AS index_date,
        (count(billed_at) > 0)::INT AS target_ecg_afib
    FROM $latest_admission_index
    LEFT JOIN (FROM $outcome_bills WHERE subject_id = admitted_id) USING (subject_id)
    GROUP BY subject_id
)
SELECT DISTINCT anchors.*, mchc, rdw, urea_nitrogen, white_blood_cells
FROM anchors
JOIN $admission_lab_matrix USING (subject_id, index_date)
