SELECT subject_id, coalesce(bool_or(billed_at <= index_date), false)::INT AS target_ecg_afib
FROM $latest_admission_index
LEFT JOIN $outcome_bills USING (subject_id)
GROUP BY subject_id
