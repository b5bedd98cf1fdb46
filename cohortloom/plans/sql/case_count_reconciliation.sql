SELECT
    count(*) AS cases_in_index,
    count(*) AS cases_in_labels,
    count(year_of_birth) AS cases_in_matrix
FROM $case_index
LEFT JOIN person USING (person_id)
