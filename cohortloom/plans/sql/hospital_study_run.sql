WITH adult_women AS (FROM patients WHERE gender = 'F' AND anchor_age BETWEEN 18 AND 89)
SELECT 'default' AS criteria, * FROM $lab_cohort_summary
UNION ALL
SELECT 'adult_women', * FROM (WITH patients AS (FROM adult_women) FROM $lab_cohort_summary)
