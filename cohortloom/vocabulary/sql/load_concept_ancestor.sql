SELECT
    release_date,
    try_cast(field['ancestor_concept_id'] AS BIGINT) AS ancestor_concept_id,
    try_cast(field['descendant_concept_id'] AS BIGINT) AS descendant_concept_id,
    try_cast(field['min_levels_of_separation'] AS INT) AS min_levels_of_separation,
    try_cast(field['max_levels_of_separation'] AS INT) AS max_levels_of_separation
FROM $sound_lines
WHERE file_name = 'CONCEPT_ANCESTOR.csv'
