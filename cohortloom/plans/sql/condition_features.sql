SELECT
    person_id AS subject_id,
    concat('condition_', concept_name) AS feature_name,
    1::DOUBLE AS feature_value
FROM $prior_conditions
