SELECT
    release_date,
    entry_id AS vocabulary_id,
    entry_name AS vocabulary_name,
    vocabulary_reference,
    vocabulary_version,
    entry_concept_id AS vocabulary_concept_id
FROM $load_lookup_tables
WHERE table_name = 'vocabulary'
