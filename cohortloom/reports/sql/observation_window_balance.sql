WITH histories AS (
    SELECT
        target_ecg_afib AS is_target,
        max(index_date - visit_start_date) FILTER (visit_start_date <= index_date) AS span,
        count(*) FILTER (visit_start_date <= index_date) AS visits
    FROM $described_persons
    LEFT JOIN visit_occurrence USING (person_id)
    GROUP BY person_id, target_ecg_afib
)
SELECT
    is_target,
    count(*) AS person_count,
    count(span) AS with_history,
    avg(span) AS mean_days,
    stddev_samp(span) AS sd_days,
    median(span) AS median_days,
    avg(visits) AS mean_visits
FROM histories
GROUP BY is_target
