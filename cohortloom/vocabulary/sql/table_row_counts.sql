SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL SELECT 'concept', count(*) FROM concept
UNION ALL SELECT 'concept_ancestor', count(*) FROM concept_ancestor
UNION ALL SELECT 'condition_occurrence', count(*) FROM condition_occurrence
UNION ALL SELECT 'd_icd_diagnoses', count(*) FROM d_icd_diagnoses
UNION ALL SELECT 'diagnoses_icd', count(*) FROM diagnoses_icd
UNION ALL SELECT 'labevents', count(*) FROM labevents
UNION ALL SELECT 'measurement', count(*) FROM measurement
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'visit_occurrence', count(*) FROM visit_occurrence
UNION ALL SELECT 'vocabulary_lines', count(*) FROM vocabulary_lines
