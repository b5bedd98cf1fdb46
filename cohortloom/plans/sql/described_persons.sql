SELECT
    person_id,
    index_date,
    year_of_birth,
    if(invalid_reason IS NULL, concept_name, NULL) AS gender,
    is_target AS target_ecg_afib
FROM person
JOIN $patient_index USING (person_id)
LEFT JOIN concept ON concept_id = gender_concept_id
