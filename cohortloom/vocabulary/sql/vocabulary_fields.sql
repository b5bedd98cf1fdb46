-- Every data line with its fields by column name; an empty or absent field is null.
SELECT
    line.*,
    len(texts) > len(names) AS overlong,
    map(names, [nullif(texts[place], '') FOR place IN range(1, len(names) + 1)]) AS field
FROM (SELECT *, string_split(line_text, chr(9)) AS texts FROM vocabulary_lines) AS line
JOIN (
    SELECT file_id, string_split(line_text, chr(9)) AS names FROM vocabulary_lines WHERE line_no = 1
) USING (file_id)
WHERE line_no > 1 AND line_text <> ''
