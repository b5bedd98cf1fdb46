FROM d_icd_diagnoses WHERE contains(lower(long_title), 'atrial fibrillation')
