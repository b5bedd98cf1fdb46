WITH found (release_date, concept_id, way) AS (
    SELECT release_date, descendant_concept_id, 'hierarchy'
    FROM $load_concept_ancestor
    WHERE ancestor_concept_id = 4068155
    UNION ALL
    SELECT release_date, concept_id, 'name'
    FROM $load_concept
    WHERE contains(lower(concept_name), 'atrial fibrillation')
    UNION ALL
    SELECT release_date, concept_id, 'synonym'
    FROM $load_concept_synonym
    WHERE contains(lower(concept_synonym_name), 'atrial fibrillation')
)
SELECT
    concept_id,
    bool_or(way = 'hierarchy') AS by_hierarchy,
    bool_or(way = 'name') AS by_name,
    bool_or(way = 'synonym') AS by_synonym,
    count(DISTINCT person_id) AS person_count
FROM found
LEFT JOIN condition_occurrence ON condition_concept_id = concept_id
WHERE release_date = $newest_release_date AND concept_id IS NOT NULL
GROUP BY concept_id
