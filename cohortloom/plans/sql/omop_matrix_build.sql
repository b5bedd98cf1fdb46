SELECT persons.*, feature_name, max(feature_value) AS feature_value
FROM $described_persons AS persons
LEFT JOIN $tall_features ON subject_id = person_id
GROUP BY ALL
