SELECT
    gender,
    age // 10 * 10 AS age_decade,
    target_ecg_afib,
    feature_name,
    count(*) AS patient_count,
    count(reading) AS value_count,
    avg(reading) AS mean_value,
    stddev_samp(reading) AS sd_value
FROM (
    SELECT
        *,
        unnest(['MCHC', 'RDW', 'Urea Nitrogen', 'White Blood Cells']) AS feature_name,
        unnest([mchc, rdw, urea_nitrogen, white_blood_cells]) AS reading
    FROM $demographic_filter
)
GROUP BY ALL
