SELECT
    person_id,
    (SELECT max(visit_start_date) FROM visit_occurrence WHERE person_id = person.person_id)
        AS index_date,
    0 AS is_target
FROM person
ANTI JOIN $case_index USING (person_id)
