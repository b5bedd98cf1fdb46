WITH questions AS (
    SELECT *, unnest(['MCHC', 'RDW', 'Urea Nitrogen', 'White Blood Cells']) AS feature_name
    FROM (
        SELECT *, unnest([30, 90, 180, 365, NULL]) AS reach
        FROM $latest_admission_index
        JOIN $diagnosis_labels USING (subject_id)
    )
),
answers AS (
    SELECT
        questions.*,
        last(valuenum ORDER BY charttime, valuenum) FILTER (
            charttime <= index_date AND (reach IS NULL OR charttime >= index_date - to_days(reach))
        ) AS reading
    FROM questions
    LEFT JOIN $panel_results USING (subject_id, feature_name)
    GROUP BY ALL
)
SELECT
    coalesce(reach::TEXT, 'all') AS lookback,
    feature_name,
    target_ecg_afib,
    count(*) AS patient_count,
    count(reading) AS covered_count,
    avg(reading) AS mean_value
FROM answers
GROUP BY ALL
