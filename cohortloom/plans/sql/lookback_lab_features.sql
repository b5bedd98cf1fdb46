SELECT subject_id, feature_name, last(valuenum ORDER BY charttime, valuenum) AS feature_value
FROM $latest_admission_index
JOIN $panel_results USING (subject_id)
WHERE charttime BETWEEN index_date - to_days(180) AND index_date
GROUP BY ALL
