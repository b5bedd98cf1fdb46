WITH mapped AS (
    SELECT
        vocabulary_id,
        replace(concept_code, '.', '') AS code,
        bool_or(concept_id_2 IN (SELECT concept_id FROM $descendant_concepts WHERE is_valid))
            AS is_outcome
    FROM $load_concept
    JOIN $newest_links ON concept_id_1 = concept_id AND relationship_id = 'Maps to'
    WHERE release_date = $newest_release_date
    GROUP BY vocabulary_id, code
),
billed AS (
    SELECT bill.subject_id, stay.admittime, is_outcome, code IS NULL AS is_unmapped
    FROM diagnoses_icd AS bill
    LEFT JOIN admissions AS stay USING (hadm_id)
    LEFT JOIN mapped ON code = icd_code AND vocabulary_id = 'ICD' || icd_version
)
SELECT
    subject_id,
    target_ecg_afib AS text_label,
    coalesce(bool_or(is_outcome AND admittime <= index_date), false)::INT AS hierarchy_label,
    count(*) FILTER (is_unmapped) AS unmapped_count
FROM $latest_admission_index
JOIN $diagnosis_labels USING (subject_id)
LEFT JOIN billed USING (subject_id)
GROUP BY subject_id, text_label
