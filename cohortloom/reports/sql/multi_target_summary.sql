WITH billed AS (
    SELECT bill.subject_id, stay.admittime, lower(long_title) AS title
    FROM d_icd_diagnoses
    JOIN diagnoses_icd AS bill USING (icd_code, icd_version)
    JOIN admissions AS stay USING (hadm_id)
),
mentions AS (
    SELECT
        *,
        unnest(['ecg_afib', 'heart_failure', 'kidney_disease']) AS variable_name,
        unnest(['atrial fibrillation', 'heart failure', 'kidney disease']) AS phrase
    FROM $latest_admission_index
    LEFT JOIN billed USING (subject_id)
),
labelled AS (
    SELECT
        variable_name,
        coalesce(bool_or(contains(title, phrase) AND admittime <= index_date), false)::INT AS label
    FROM mentions
    GROUP BY variable_name, subject_id
)
SELECT
    variable_name,
    label,
    count(*) AS patient_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY variable_name) AS percent_of_cohort
FROM labelled
GROUP BY variable_name, label
