SELECT person_id, is_target, concept_id, concept_name
FROM $patient_index
JOIN condition_occurrence USING (person_id)
JOIN concept ON concept_id = condition_concept_id
ANTI JOIN $descendant_concepts USING (concept_id)
WHERE invalid_reason IS NULL AND condition_start_date <= index_date
