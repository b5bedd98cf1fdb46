WITH cells AS $measurement_cells
SELECT
    a.feature_name AS feature_a,
    b.feature_name AS feature_b,
    count(*) AS person_count,
    CASE
        WHEN count(DISTINCT a.feature_value) > 1 AND count(DISTINCT b.feature_value) > 1
            THEN corr(a.feature_value, b.feature_value)
    END AS correlation
FROM cells AS a
JOIN cells AS b ON a.person_id = b.person_id AND a.feature_name < b.feature_name
GROUP BY feature_a, feature_b
