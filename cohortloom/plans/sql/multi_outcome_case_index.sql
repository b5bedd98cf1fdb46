SELECT
    ancestor_concept_id AS outcome_concept_id,
    person_id,
    min(condition_start_date) AS index_date,
    count(DISTINCT condition_occurrence_id) AS occurrence_count
FROM concept_ancestor
JOIN concept ON concept_id = descendant_concept_id
JOIN condition_occurrence ON condition_concept_id = concept_id
WHERE invalid_reason IS NULL
GROUP BY ALL
