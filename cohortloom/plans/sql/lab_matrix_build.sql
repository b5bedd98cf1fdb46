FROM $lab_feature_matrix SEMI JOIN $sample_subjects USING (subject_id)
