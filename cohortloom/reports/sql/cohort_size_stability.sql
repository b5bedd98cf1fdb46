WITH members AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source ORDER BY member) - 1 AS place,
        count(*) OVER (PARTITION BY source) AS total
    FROM (
        SELECT 'omop' AS source, person_id AS member, target_ecg_afib AS label
        FROM $described_persons
        UNION ALL
        SELECT 'extract', subject_id, target_ecg_afib FROM $diagnosis_labels
    )
),
cells (source, member, feature_name, value) AS (
    SELECT 'omop', person_id, feature_name, feature_value FROM $measurement_cells
    UNION ALL
    SELECT 'extract', subject_id, feature_name, feature_value FROM $lookback_lab_features
),
duels AS (
    SELECT
        source, feature_name, ill.place, ill.place - well.place AS apart,
        (sign(ill.value - well.value) + 1) / 2 AS won
    FROM (FROM cells JOIN members USING (source, member) WHERE label = 1) AS ill
    JOIN (FROM cells JOIN members USING (source, member) WHERE label = 0) AS well
        USING (source, feature_name)
),
deals AS (
    SELECT DISTINCT
        source, cohort_size, feature_name, greatest(total // cohort_size, 1) AS cohort_count
    FROM (
        SELECT *, unnest([100, 1000, 10000]) AS cohort_size
        FROM cells JOIN members USING (source, member)
    )
),
cohorts AS (
    SELECT source, cohort_size, feature_name, avg(won) AS auc
    FROM deals JOIN duels USING (source, feature_name)
    WHERE apart % cohort_count = 0
    GROUP BY source, cohort_size, feature_name, place % cohort_count
)
SELECT
    source,
    cohort_size,
    feature_name,
    cohort_count,
    count(auc) AS defined_count,
    count(*) FILTER (auc > 0.5) AS above_count,
    count(*) FILTER (auc < 0.5) AS below_count,
    avg(auc) AS mean_auc,
    stddev_samp(auc) AS sd_auc,
    whole_auc
FROM deals
LEFT JOIN cohorts USING (source, cohort_size, feature_name)
LEFT JOIN (SELECT source, feature_name, avg(won) AS whole_auc FROM duels GROUP BY ALL)
    USING (source, feature_name)
GROUP BY ALL
