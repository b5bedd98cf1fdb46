WITH persons AS $described_persons,
categories (variable_role, variable_name, omop_concept_id, category_value) AS (
    SELECT 'Demographics', 'Gender', matched_concept_id, gender
    FROM persons
    LEFT JOIN $standard_concept_lookup ON match_name = lower(gender)
    UNION ALL
    SELECT 'Target / Outcome', 'Atrial Fibrillation (Target)', 4068155, target_ecg_afib::TEXT
    FROM persons
)
SELECT
    variable_role,
    variable_name,
    omop_concept_id,
    'Categorical' AS data_type,
    category_value,
    count(*)::TEXT AS metric_mean_or_count,
    round(100 * count(*) / sum(count(*)) OVER (PARTITION BY variable_name), 1)::TEXT
        AS metric_sd_or_proportion
FROM categories
GROUP BY variable_role, variable_name, omop_concept_id, category_value
UNION ALL
SELECT 'Demographics', 'Year of Birth', NULL, 'Continuous', 'N/A', round(COLUMNS(*), 2)::TEXT
FROM (SELECT avg(year_of_birth), stddev_samp(year_of_birth) FROM persons)
