SELECT
    release_date,
    entry_id AS concept_class_id,
    entry_name AS concept_class_name,
    entry_concept_id AS concept_class_concept_id
FROM $load_lookup_tables
WHERE table_name = 'concept_class'
