SELECT
    release_date,
    try_cast(regexp_extract(field['concept_id'], '\A *[+-]?[0-9]+ *\z') AS BIGINT) AS concept_id,
    field['concept_synonym_name'] AS concept_synonym_name,
    try_cast(regexp_extract(field['language_concept_id'], '\A *[+-]?[0-9]+ *\z') AS BIGINT)
        AS language_concept_id
FROM $vocabulary_fields
WHERE file_name = 'CONCEPT_SYNONYM.csv' AND NOT overlong
