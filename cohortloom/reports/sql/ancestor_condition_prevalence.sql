SELECT
    ancestor_concept_id,
    ancestor.concept_name,
    count(DISTINCT person_id) FILTER (is_target = 1) AS case_count,
    count(DISTINCT person_id) FILTER (is_target = 0) AS control_count
FROM person
JOIN $prior_conditions AS earlier USING (person_id)
JOIN concept_ancestor ON descendant_concept_id = earlier.concept_id
LEFT JOIN concept AS ancestor ON ancestor.concept_id = ancestor_concept_id
GROUP BY ALL
