SELECT measurement.*, concept_name AS measurement_name, first_adm_date
FROM (SELECT person_id, min(visit_start_date) AS first_adm_date FROM visit_occurrence GROUP BY ALL)
JOIN measurement USING (person_id)
JOIN concept ON concept_id = measurement_concept_id
WHERE measurement_date - first_adm_date BETWEEN 0 AND 2
