SELECT
    variable_name,
    count(reading) AS sample_n,
    avg(reading) AS estimate,
    stddev_samp(reading) / sqrt(count(reading)) AS std_error
FROM (
    SELECT
        unnest(['target_ecg_afib', 'MCHC', 'RDW', 'Urea Nitrogen', 'White Blood Cells'])
            AS variable_name,
        unnest([target_ecg_afib, mchc, rdw, urea_nitrogen, white_blood_cells]) AS reading
    FROM $lab_matrix_build
)
GROUP BY variable_name
