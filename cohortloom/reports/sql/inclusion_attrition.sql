WITH steps AS (
    SELECT
        target_ecg_afib,
        unnest(range(1, 7))::INT AS step_no,
        [
            true, target_ecg_afib IS NOT NULL, (anchor_age >= 0) IS TRUE, (gender = 'F') IS TRUE,
            (anchor_age >= 18) IS TRUE, (anchor_age <= 89) IS TRUE
        ] AS tests
    FROM patients
    LEFT JOIN $diagnosis_labels USING (subject_id)
)
SELECT
    step_no,
    ['all', 'admitted', 'age_known', 'female', 'adult', 'age_up_to_89'][step_no] AS criterion,
    count(*) FILTER (list_bool_and(tests[:step_no])) AS remaining,
    count(*) FILTER (list_position(tests, false) = step_no) AS removed,
    count(*) FILTER (list_bool_and(tests[:step_no]) AND target_ecg_afib = 1) AS case_count
FROM steps
GROUP BY step_no
