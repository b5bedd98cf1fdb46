-- The default lab panel: item code and test name.
SELECT
    subject_id,
    charttime,
    valuenum,
    CASE itemid
        WHEN 51249 THEN 'MCHC'
        WHEN 51277 THEN 'RDW'
        WHEN 51006 THEN 'Urea Nitrogen'
        WHEN 51301 THEN 'White Blood Cells'
    END AS feature_name
FROM labevents
WHERE valuenum IS NOT NULL AND feature_name IS NOT NULL
