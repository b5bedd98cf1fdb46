SELECT
    release_date,
    entry_id AS relationship_id,
    entry_name AS relationship_name,
    is_hierarchical,
    defines_ancestry,
    reverse_relationship_id,
    entry_concept_id AS relationship_concept_id
FROM $load_lookup_tables
WHERE table_name = 'relationship'
