SELECT table_name, column_count, coalesce(row_count, 0) AS row_count
FROM (
    VALUES
        ('vocabulary', 5), ('domain', 3), ('concept_class', 3), ('relationship', 6),
        ('concept', 10), ('concept_relationship', 6), ('concept_ancestor', 4),
        ('concept_synonym', 3), ('drug_strength', 12)
) AS declared (table_name, column_count)
LEFT JOIN $table_row_counts USING (table_name)
ORDER BY table_name
