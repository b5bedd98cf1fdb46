WITH included AS $demographic_filter,
categories (variable_role, variable_name, category_value) AS (
    SELECT 'Demographics', 'Gender', gender FROM included
    UNION ALL
    SELECT 'Target / Outcome', 'ecg_afib', target_ecg_afib::TEXT FROM included
),
readings AS (
    SELECT
        unnest(['Anchor Age', 'MCHC', 'RDW', 'Urea Nitrogen', 'White Blood Cells']) AS measure,
        unnest([age, mchc, rdw, urea_nitrogen, white_blood_cells]) AS reading
    FROM included
)
SELECT
    variable_role,
    variable_name,
    'Categorical' AS data_type,
    category_value,
    count(*)::TEXT AS metric_mean_or_count,
    round(100 * count(*) / sum(count(*)) OVER (PARTITION BY variable_name), 1)::TEXT
        AS metric_sd_or_proportion
FROM categories
GROUP BY variable_role, variable_name, category_value
UNION ALL
SELECT
    if(measure = 'Anchor Age', 'Demographics', 'Lab Feature'),
    measure,
    'Continuous',
    'N/A',
    round(avg(reading), 2)::TEXT,
    round(stddev_samp(reading), 2)::TEXT
FROM readings
GROUP BY measure
