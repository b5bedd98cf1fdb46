WITH persons AS (
    SELECT
        person_id AS subject_id,
        target_ecg_afib = 1 AS is_case,
        count(*) FILTER (target_ecg_afib = 1) OVER () AS cases,
        count(*) FILTER (target_ecg_afib = 0) OVER () AS controls
    FROM $described_persons
)
SELECT
    feature_name,
    count(DISTINCT subject_id) FILTER (is_case) AS cases_with,
    cases - cases_with AS cases_without,
    count(DISTINCT subject_id) FILTER (NOT is_case) AS controls_with,
    controls - controls_with AS controls_without,
    (cases_with + 0.5)::DOUBLE * (controls_without + 0.5)
        / (cases_without + 0.5) / (controls_with + 0.5) AS odds_ratio
FROM persons
JOIN $condition_features USING (subject_id)
GROUP BY feature_name, cases, controls
