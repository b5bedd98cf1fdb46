FROM $condition_features UNION ALL FROM $latest_measurements
