SELECT
    file_id,
    line_no,
    release_date,
    try_cast(field['concept_id'] AS BIGINT) AS concept_id,
    field['concept_name'] AS concept_name,
    field['domain_id'] AS domain_id,
    field['vocabulary_id'] AS vocabulary_id,
    field['concept_class_id'] AS concept_class_id,
    field['standard_concept'] AS standard_concept,
    field['concept_code'] AS concept_code,
    try_strptime(field['valid_start_date'], '%Y%m%d')::DATE AS valid_start_date,
    try_strptime(field['valid_end_date'], '%Y%m%d')::DATE AS valid_end_date,
    field['invalid_reason'] AS invalid_reason
FROM $sound_lines
WHERE file_name = 'CONCEPT.csv'
