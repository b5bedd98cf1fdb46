WITH installed AS $patient_index,
refreshed AS (
    WITH concept AS (FROM $load_concept WHERE release_date = $newest_release_date),
    concept_ancestor AS (FROM $load_concept_ancestor WHERE release_date = $newest_release_date)
    FROM $patient_index
)
SELECT
    person_id,
    installed.is_target AS old_is_target,
    refreshed.is_target AS new_is_target,
    installed.index_date AS old_index_date,
    refreshed.index_date AS new_index_date
FROM installed
FULL JOIN refreshed USING (person_id)
WHERE old_is_target IS DISTINCT FROM new_is_target OR old_index_date IS DISTINCT FROM new_index_date
