SELECT
    feature_name,
    count(*) FILTER (is_case) AS case_n,
    avg(feature_value) FILTER (is_case) AS case_mean,
    stddev_samp(feature_value) FILTER (is_case) AS case_sd,
    count(*) FILTER (NOT is_case) AS control_n,
    avg(feature_value) FILTER (NOT is_case) AS control_mean,
    stddev_samp(feature_value) FILTER (NOT is_case) AS control_sd,
    (case_mean - control_mean) / nullif(sqrt((case_sd ^ 2 + control_sd ^ 2) / 2), 0)
        AS std_difference,
    (sum(mid_rank) FILTER (is_case) - case_n * (case_n + 1) / 2) / nullif(case_n * control_n, 0)
        AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM $measurement_cells
    WINDOW rising AS (PARTITION BY feature_name ORDER BY feature_value)
)
GROUP BY feature_name
