SELECT
    release_date,
    lower(replace(file_name, '.csv', '')) AS table_name,
    field[table_name || '_id'] AS entry_id,
    field[table_name || '_name'] AS entry_name,
    try_cast(field[table_name || '_concept_id'] AS BIGINT) AS entry_concept_id,
    field['vocabulary_reference'] AS vocabulary_reference,
    field['vocabulary_version'] AS vocabulary_version,
    field['is_hierarchical'] AS is_hierarchical,
    field['defines_ancestry'] AS defines_ancestry,
    field['reverse_relationship_id'] AS reverse_relationship_id
FROM $sound_lines
WHERE table_name IN ('vocabulary', 'domain', 'concept_class', 'relationship')
