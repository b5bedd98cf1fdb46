WITH persons AS $patient_index,
timed (source_table, label, patient, event, happened, anchored) AS (
    SELECT
        'condition_occurrence', is_target, person_id,
        condition_occurrence_id, condition_start_date, index_date
    FROM persons JOIN condition_occurrence USING (person_id)
    UNION ALL
    SELECT 'measurement', is_target, person_id, measurement_id, measurement_date, index_date
    FROM persons JOIN measurement USING (person_id)
    UNION ALL
    SELECT 'labevents', target_ecg_afib, subject_id, labevent_id, charttime, index_date
    FROM $latest_admission_index
    JOIN $diagnosis_labels USING (subject_id)
    JOIN labevents USING (subject_id)
)
SELECT
    source_table,
    label,
    CASE
        WHEN happened < anchored THEN 'before'
        WHEN happened = anchored THEN 'at'
        WHEN happened > anchored THEN 'after'
        ELSE 'unknown'
    END AS timing,
    count(DISTINCT event) AS event_count,
    count(DISTINCT patient) AS patient_count
FROM timed
GROUP BY ALL
