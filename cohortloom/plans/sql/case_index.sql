SELECT person_id, min(condition_start_date) AS index_date, 1 AS is_target
FROM condition_occurrence
WHERE condition_concept_id IN (SELECT concept_id FROM $descendant_concepts WHERE is_valid)
GROUP BY person_id
