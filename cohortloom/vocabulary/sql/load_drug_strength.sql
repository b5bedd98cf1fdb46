SELECT
    release_date,
    try_cast(field['drug_concept_id'] AS BIGINT) AS drug_concept_id,
    try_cast(field['ingredient_concept_id'] AS BIGINT) AS ingredient_concept_id,
    try_cast(field['amount_value'] AS DOUBLE) AS amount_value,
    try_cast(field['amount_unit_concept_id'] AS BIGINT) AS amount_unit_concept_id,
    try_cast(field['numerator_value'] AS DOUBLE) AS numerator_value,
    try_cast(field['numerator_unit_concept_id'] AS BIGINT) AS numerator_unit_concept_id,
    try_cast(field['denominator_value'] AS DOUBLE) AS denominator_value,
    try_cast(field['denominator_unit_concept_id'] AS BIGINT) AS denominator_unit_concept_id,
    try_cast(field['box_size'] AS INT) AS box_size,
    try_strptime(field['valid_start_date'], '%Y%m%d')::DATE AS valid_start_date,
    try_strptime(field['valid_end_date'], '%Y%m%d')::DATE AS valid_end_date,
    field['invalid_reason'] AS invalid_reason
FROM $sound_lines
WHERE file_name = 'DRUG_STRENGTH.csv'
