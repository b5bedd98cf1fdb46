SELECT
    release_date,
    try_cast(field['concept_id_1'] AS BIGINT) AS concept_id_1,
    try_cast(field['concept_id_2'] AS BIGINT) AS concept_id_2,
    field['relationship_id'] AS relationship_id,
    try_strptime(field['valid_start_date'], '%Y%m%d')::DATE AS valid_start_date,
    try_strptime(field['valid_end_date'], '%Y%m%d')::DATE AS valid_end_date,
    field['invalid_reason'] AS invalid_reason
FROM $sound_lines
WHERE file_name = 'CONCEPT_RELATIONSHIP.csv'
