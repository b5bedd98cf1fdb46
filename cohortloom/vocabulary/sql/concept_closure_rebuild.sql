WITH RECURSIVE edges AS MATERIALIZED (
    SELECT concept_id_1 AS child, concept_id_2 AS parent
    FROM $newest_links
    WHERE relationship_id = 'Is a' AND child <> parent
),
selves AS (SELECT child AS node FROM edges UNION SELECT parent FROM edges),
reaches (low, high) AS (
    FROM edges UNION SELECT low, parent FROM reaches JOIN edges ON child = high
),
nearest (low, high, levels) USING KEY (low, high) AS (
    SELECT node, node, 0 FROM selves
    UNION ALL
    SELECT DISTINCT low, parent, levels + 1
    FROM nearest
    JOIN edges ON child = high
    WHERE (low, parent) NOT IN (SELECT (low, high) FROM recurring.nearest)
),
cyclic AS (
    SELECT DISTINCT below.low, above.high
    FROM reaches AS circle
    JOIN reaches AS below ON below.high = circle.low
    JOIN reaches AS above ON above.low = circle.high
    WHERE circle.low = circle.high
),
walks (low, high, levels) AS (
    SELECT node, node, 0 FROM selves
    UNION
    SELECT low, parent, levels + 1
    FROM walks
    JOIN edges ON child = high
    WHERE (low, parent) NOT IN (SELECT (low, high) FROM cyclic)
),
rebuilt AS (
    SELECT
        high AS ancestor_concept_id,
        low AS descendant_concept_id,
        nearest.levels AS min_levels_of_separation,
        max(walks.levels) AS max_levels_of_separation
    FROM nearest
    LEFT JOIN walks USING (low, high)
    GROUP BY ALL
)
SELECT
    rebuilt.*,
    CASE
        WHEN count(release_date) = 0 THEN 'missing'
        WHEN bool_or(
            theirs.min_levels_of_separation = rebuilt.min_levels_of_separation
            AND theirs.max_levels_of_separation = rebuilt.max_levels_of_separation
        ) THEN 'same'
        ELSE 'differs'
    END AS shipped
FROM rebuilt
LEFT JOIN (FROM $load_concept_ancestor WHERE release_date = $newest_release_date) AS theirs
    USING (ancestor_concept_id, descendant_concept_id)
GROUP BY ALL
