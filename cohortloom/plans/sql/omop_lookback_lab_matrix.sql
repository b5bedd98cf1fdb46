WITH persons AS $described_persons,
recent AS (
    SELECT
        person_id,
        concept_name AS lab,
        last(value_as_number ORDER BY measurement_date, value_as_number) AS reading
    FROM persons
    JOIN measurement USING (person_id)
    JOIN concept ON concept_id = measurement_concept_id
    WHERE invalid_reason IS NULL
        AND value_as_number IS NOT NULL
        AND index_date - measurement_date BETWEEN 0 AND 180
    GROUP BY ALL
)
SELECT
    person_id,
    index_date,
    target_ecg_afib,
    max(reading) FILTER (lab = 'MCHC') AS mchc,
    max(reading) FILTER (lab = 'RDW') AS rdw,
    max(reading) FILTER (lab = 'Urea Nitrogen') AS urea_nitrogen,
    max(reading) FILTER (lab = 'White Blood Cells') AS white_blood_cells
FROM persons
LEFT JOIN recent USING (person_id)
GROUP BY ALL
