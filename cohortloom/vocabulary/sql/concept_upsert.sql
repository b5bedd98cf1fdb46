SELECT DISTINCT ON (concept_id) * EXCLUDE (file_id, line_no)
FROM (FROM concept UNION ALL BY NAME FROM $concept_lines)
ORDER BY concept_id, release_date DESC NULLS LAST, file_id DESC, line_no DESC
