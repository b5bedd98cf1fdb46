WITH counts AS (
    SELECT
        lines.release_date,
        lower(replace(lines.file_name, '.csv', '')) AS table_name,
        count(DISTINCT file_id) AS files,
        count(*) FILTER (line_no > 1 AND line_text <> '' AND fault IS NULL) AS sound,
        count(fault) AS faulty
    FROM vocabulary_lines AS lines
    LEFT JOIN $vocabulary_line_faults USING (file_id, line_no)
    GROUP BY ALL
),
judged AS (
    SELECT
        release_date,
        table_name,
        coalesce(files, 0) AS file_count,
        coalesce(sound, 0) AS row_count,
        coalesce(faulty, 0) AS faulty_count,
        file_count > 0 AND (faulty_count = 0 OR table_name = 'concept_synonym') AS fit_to_publish
    FROM (
        SELECT *, unnest((SELECT list(table_name) FROM $vocabulary_create_tables)) AS table_name
        FROM (SELECT DISTINCT release_date FROM vocabulary_lines)
    )
    LEFT JOIN counts USING (release_date, table_name)
)
SELECT *, bool_and(fit_to_publish) OVER (PARTITION BY release_date) AS release_fit FROM judged
