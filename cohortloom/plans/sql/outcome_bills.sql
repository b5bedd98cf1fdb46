SELECT bill.subject_id, stay.subject_id AS admitted_id, stay.admittime AS billed_at
FROM $codes_matching_text
JOIN diagnoses_icd AS bill USING (icd_code, icd_version)
JOIN admissions AS stay USING (hadm_id)
