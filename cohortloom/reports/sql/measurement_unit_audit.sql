SELECT
    concat('measurement_', concept_name) AS feature_name,
    count(*) AS row_count,
    count(DISTINCT concept_id) AS concept_count,
    count(DISTINCT [unit_concept_id]) AS unit_count,
    first(unit_concept_id ORDER BY in_unit DESC, unit_concept_id) AS main_unit_concept_id,
    count(*) - max(in_unit) AS other_unit_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY concept_name, unit_concept_id) AS in_unit
    FROM measurement
    JOIN concept ON concept_id = measurement_concept_id
    WHERE invalid_reason IS NULL AND value_as_number IS NOT NULL
)
GROUP BY concept_name
