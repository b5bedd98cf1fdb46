SELECT
    subject_id,
    last(hadm_id ORDER BY admittime, hadm_id) AS index_visit_id,
    max(admittime) AS index_date
FROM patients
JOIN admissions USING (subject_id)
GROUP BY subject_id
