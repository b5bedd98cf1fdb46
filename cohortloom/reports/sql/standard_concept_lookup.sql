SELECT DISTINCT ON (match_name) lower(concept_name) AS match_name, concept_id AS matched_concept_id
FROM concept
WHERE standard_concept = 'S'
ORDER BY match_name, concept_id
