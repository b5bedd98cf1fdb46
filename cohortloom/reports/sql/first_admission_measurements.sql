SELECT
    person_id,
    measurement_name,
    measurement_date,
    value_as_number,
    (SELECT concept_name FROM concept WHERE concept_id = unit_concept_id) AS unit,
    first_adm_date
FROM $early_measurements
ORDER BY person_id, measurement_date, measurement_name, value_as_number, unit
LIMIT 50
