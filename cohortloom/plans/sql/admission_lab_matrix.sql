WITH recent AS (
    SELECT hadm_id, feature_name AS lab, last(valuenum ORDER BY charttime, valuenum) AS reading
    FROM admissions
    JOIN $panel_results USING (subject_id)
    WHERE charttime BETWEEN admittime - to_days(180) AND admittime
    GROUP BY ALL
)
SELECT
    hadm_id,
    subject_id,
    admittime AS index_date,
    coalesce(bool_or(billed_at <= admittime), false)::INT AS target_ecg_afib,
    max(reading) FILTER (lab = 'MCHC') AS mchc,
    max(reading) FILTER (lab = 'RDW') AS rdw,
    max(reading) FILTER (lab = 'Urea Nitrogen') AS urea_nitrogen,
    max(reading) FILTER (lab = 'White Blood Cells') AS white_blood_cells
FROM patients
JOIN admissions USING (subject_id)
LEFT JOIN $outcome_bills USING (subject_id)
LEFT JOIN recent USING (hadm_id)
GROUP BY hadm_id, subject_id, admittime
