SELECT
    'omop' AS cohort,
    person_id AS member_id,
    (year(index_date) - year_of_birth)::INT AS age,
    (gender = 'FEMALE')::INT AS female,
    target_ecg_afib AS label
FROM $described_persons
WHERE index_date IS NOT NULL AND gender IN ('FEMALE', 'MALE')
UNION ALL
SELECT 'extract', subject_id, anchor_age, (gender = 'F')::INT, target_ecg_afib
FROM patients
JOIN $diagnosis_labels USING (subject_id)
WHERE anchor_age >= 0 AND gender IN ('F', 'M')
