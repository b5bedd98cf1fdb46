WITH RECURSIVE successors AS MATERIALIZED (
    SELECT concept_id_1 AS concept_id, min(concept_id_2) AS successor
    FROM $newest_links
    WHERE relationship_id = 'Concept replaced by'
    GROUP BY ALL
),
chains (trail) AS (
    SELECT [concept_id] FROM successors
    UNION ALL
    SELECT list_append(trail, successor)
    FROM chains
    JOIN successors ON concept_id = trail[-1]
    WHERE NOT list_contains(trail, successor)
)
SELECT
    concept_id,
    trail[-1] AS final_concept_id,
    (len(trail) - 1)::INT AS hops,
    (SELECT count(*) FROM condition_occurrence WHERE condition_concept_id = concept_id)
        AS occurrence_count
FROM successors
LEFT JOIN (FROM chains WHERE trail[-1] NOT IN (SELECT concept_id FROM successors))
    ON trail[1] = concept_id
