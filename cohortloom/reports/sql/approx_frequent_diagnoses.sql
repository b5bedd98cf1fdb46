SELECT icd_code, icd_version, long_title, count(*) AS approx_rows
FROM diagnoses_icd
LEFT JOIN d_icd_diagnoses USING (icd_code, icd_version)
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
GROUP BY icd_code, icd_version, long_title
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
