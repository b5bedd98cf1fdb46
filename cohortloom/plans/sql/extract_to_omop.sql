WITH persons AS (FROM patients WHERE anchor_age >= 0),
named AS (
    SELECT source_value, min(concept_id) AS concept_id
    FROM (
        VALUES ('F', 'FEMALE'), ('M', 'MALE'), ('51249', 'MCHC'), ('51277', 'RDW'),
            ('51006', 'Urea Nitrogen'), ('51301', 'White Blood Cells')
    ) AS known (source_value, concept_name)
    JOIN concept USING (concept_name)
    WHERE invalid_reason IS NULL
    GROUP BY source_value
),
mapped AS (
    SELECT DISTINCT vocabulary_id, replace(concept_code, '.', '') AS code, concept_id_2
    FROM $load_concept
    JOIN $newest_links ON concept_id_1 = concept_id AND relationship_id = 'Maps to'
    WHERE release_date = $newest_release_date
)
SELECT
    'person' AS table_name,
    subject_id AS person_id,
    NULL::BIGINT AS visit_occurrence_id,
    NULL::DATE AS event_date,
    anchor_year - anchor_age AS year_of_birth,
    NULL::DOUBLE AS value_as_number,
    gender AS source_value,
    coalesce(concept_id, 0) AS concept_id
FROM persons
LEFT JOIN named ON source_value = gender
UNION ALL
SELECT 'visit_occurrence', subject_id, hadm_id, admittime::DATE, NULL, NULL, admission_type, 0
FROM admissions
SEMI JOIN persons USING (subject_id)
UNION ALL
SELECT
    'measurement', subject_id, hadm_id, charttime::DATE, NULL, valuenum, itemid::TEXT,
    coalesce(concept_id, 0)
FROM (SELECT DISTINCT * FROM labevents WHERE charttime IS NOT NULL)
SEMI JOIN persons USING (subject_id)
LEFT JOIN named ON source_value = itemid::TEXT
UNION ALL
SELECT
    'condition_occurrence', bill.subject_id, hadm_id, admittime::DATE, NULL, NULL, icd_code,
    coalesce(concept_id_2, 0)
FROM (SELECT DISTINCT * FROM diagnoses_icd SEMI JOIN persons USING (subject_id)) AS bill
JOIN admissions USING (hadm_id)
LEFT JOIN mapped ON code = icd_code AND vocabulary_id = 'ICD' || icd_version
