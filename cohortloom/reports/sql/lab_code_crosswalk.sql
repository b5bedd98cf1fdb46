WITH standard AS (
    SELECT
        measurement_concept_id,
        unit.concept_name AS unit,
        test.concept_name AS measurement_name,
        value_as_number AS value
    FROM measurement
    JOIN concept AS test ON test.concept_id = measurement_concept_id AND test.invalid_reason IS NULL
    JOIN concept AS unit ON unit.concept_id = unit_concept_id
    WHERE value_as_number IS NOT NULL
),
hospital AS (
    SELECT DISTINCT labevent_id, itemid, valueuom AS unit, valuenum AS value
    FROM labevents
    WHERE valuenum IS NOT NULL
),
readings AS (
    SELECT measurement_concept_id, unit, itemid, measurement_name, value, 1 AS a, 0 AS b
    FROM standard JOIN (SELECT DISTINCT itemid, unit FROM hospital) USING (unit)
    UNION ALL
    SELECT measurement_concept_id, unit, itemid, measurement_name, value, 0, 1
    FROM hospital JOIN (SELECT DISTINCT * EXCLUDE (value) FROM standard) USING (unit)
),
distances AS (
    SELECT
        measurement_concept_id,
        unit,
        itemid,
        measurement_name,
        sum(a)::BIGINT AS omop_n,
        sum(b)::BIGINT AS extract_n,
        max(gap) AS distance
    FROM (
        SELECT
            *, abs(sum(a) OVER up_to / sum(a) OVER pair - sum(b) OVER up_to / sum(b) OVER pair) AS gap
        FROM readings
        WINDOW pair AS (PARTITION BY measurement_concept_id, unit, itemid),
            up_to AS (PARTITION BY measurement_concept_id, unit, itemid ORDER BY value)
    )
    GROUP BY ALL
)
SELECT
    *,
    distance <= min(distance) OVER (PARTITION BY measurement_concept_id, unit) + 1e-9 AS is_closest
FROM distances
