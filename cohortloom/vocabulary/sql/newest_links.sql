SELECT DISTINCT relationship_id, concept_id_1, concept_id_2
FROM $load_concept_relationship
WHERE release_date = $newest_release_date AND invalid_reason IS NULL
