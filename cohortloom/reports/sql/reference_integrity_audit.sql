WITH pointers (reference_name, target, id) AS (
    SELECT 'person.gender_concept_id', 'concept', gender_concept_id::TEXT FROM person
    UNION ALL SELECT 'visit_occurrence.person_id', 'person', person_id FROM visit_occurrence
    UNION ALL SELECT 'condition_occurrence.person_id', 'person', person_id FROM condition_occurrence
    UNION ALL SELECT 'condition_occurrence.condition_concept_id', 'concept', condition_concept_id
        FROM condition_occurrence
    UNION ALL SELECT 'measurement.person_id', 'person', person_id FROM measurement
    UNION ALL SELECT 'measurement.measurement_concept_id', 'concept', measurement_concept_id
        FROM measurement
    UNION ALL SELECT 'measurement.unit_concept_id', 'concept', unit_concept_id FROM measurement
    UNION ALL SELECT 'admissions.subject_id', 'patient', subject_id FROM admissions
    UNION ALL SELECT 'diagnoses_icd.subject_id', 'patient', subject_id FROM diagnoses_icd
    UNION ALL SELECT 'diagnoses_icd.hadm_id', 'admission', hadm_id FROM diagnoses_icd
    UNION ALL SELECT 'diagnoses_icd.icd_code', 'code', icd_version || ':' || icd_code
        FROM diagnoses_icd
    UNION ALL SELECT 'labevents.subject_id', 'patient', subject_id FROM labevents
),
known (target, id, retired) AS (
    SELECT 'concept', concept_id::TEXT, invalid_reason IS NOT NULL FROM concept
    UNION ALL SELECT 'person', person_id, false FROM person
    UNION ALL SELECT 'patient', subject_id, false FROM patients
    UNION ALL SELECT 'admission', hadm_id, false FROM admissions
    UNION ALL SELECT 'code', icd_version || ':' || icd_code, false FROM d_icd_diagnoses
)
SELECT
    reference_name,
    count(*) AS row_count,
    count(*) - count(id) AS null_count,
    count(id) - count(retired) AS unknown_count,
    count(*) FILTER (retired) AS deprecated_count
FROM pointers
LEFT JOIN known USING (target, id)
GROUP BY reference_name
