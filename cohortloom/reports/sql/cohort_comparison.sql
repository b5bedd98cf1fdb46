WITH members AS (
    SELECT
        true AS in_omop,
        [
            year(index_date) - year_of_birth,
            CASE gender WHEN 'FEMALE' THEN 1 WHEN 'MALE' THEN 0 END,
            target_ecg_afib,
            max(feature_value) FILTER (feature_name = 'measurement_MCHC'),
            max(feature_value) FILTER (feature_name = 'measurement_RDW'),
            max(feature_value) FILTER (feature_name = 'measurement_Urea Nitrogen'),
            max(feature_value) FILTER (feature_name = 'measurement_White Blood Cells')
        ] AS traits
    FROM $omop_matrix_build
    GROUP BY person_id, index_date, year_of_birth, gender, target_ecg_afib
    UNION ALL
    SELECT
        false,
        [
            age, CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END, target_ecg_afib,
            mchc, rdw, urea_nitrogen, white_blood_cells
        ]
    FROM $demographic_filter
),
readings AS (
    SELECT
        in_omop,
        unnest(traits) AS reading,
        unnest([
            'age', 'female', 'target_ecg_afib', 'MCHC', 'RDW', 'Urea Nitrogen', 'White Blood Cells'
        ]) AS variable_name
    FROM members
)
SELECT
    variable_name,
    count(reading) FILTER (in_omop) AS omop_n,
    avg(reading) FILTER (in_omop) AS omop_mean,
    stddev_samp(reading) FILTER (in_omop) AS omop_sd,
    count(reading) FILTER (NOT in_omop) AS extract_n,
    avg(reading) FILTER (NOT in_omop) AS extract_mean,
    stddev_samp(reading) FILTER (NOT in_omop) AS extract_sd,
    (omop_mean - extract_mean) / nullif(sqrt((omop_sd ^ 2 + extract_sd ^ 2) / 2), 0)
        AS std_difference
FROM readings
GROUP BY variable_name
