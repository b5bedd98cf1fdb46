SELECT
    measurement_concept_id,
    unit_concept_id,
    measurement_name,
    count(*) AS row_count,
    count(DISTINCT person_id) AS person_count,
    person_count / (SELECT count(DISTINCT person_id) FROM visit_occurrence) AS person_share,
    count(value_as_number) AS value_count,
    avg(value_as_number) AS mean_value,
    stddev_samp(value_as_number) AS sd_value,
    min(value_as_number) AS min_value,
    median(value_as_number) AS median_value,
    max(value_as_number) AS max_value
FROM $early_measurements
GROUP BY measurement_concept_id, unit_concept_id, measurement_name
