WITH newest AS (
    SELECT * EXCLUDE (release_date) FROM $concept_upsert WHERE release_date = $newest_release_date
)
SELECT
    concept_id,
    CASE
        WHEN concept.concept_id IS NULL THEN 'added'
        WHEN newest.concept_id IS NULL THEN 'absent'
        WHEN concept.invalid_reason IS NULL AND newest.invalid_reason IS NOT NULL THEN 'deprecated'
        WHEN concept.invalid_reason IS NOT NULL AND newest.invalid_reason IS NULL THEN 'revived'
        WHEN concept.concept_name <> newest.concept_name THEN 'renamed'
        ELSE 'other'
    END AS change_type,
    concept.concept_name AS old_name,
    newest.concept_name AS new_name
FROM concept
FULL JOIN newest USING (concept_id)
WHERE concept_id NOT IN (SELECT concept_id FROM (FROM concept INTERSECT FROM newest))
