SELECT
    person_id AS subject_id,
    concat('measurement_', concept_name) AS feature_name,
    last(value_as_number ORDER BY measurement_date, value_as_number) AS feature_value
FROM $patient_index
JOIN measurement USING (person_id)
JOIN concept ON concept_id = measurement_concept_id
WHERE invalid_reason IS NULL AND value_as_number IS NOT NULL AND measurement_date <= index_date
GROUP BY person_id, concept_id, concept_name
