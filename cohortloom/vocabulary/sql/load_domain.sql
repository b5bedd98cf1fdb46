SELECT
    release_date,
    entry_id AS domain_id,
    entry_name AS domain_name,
    entry_concept_id AS domain_concept_id
FROM $load_lookup_tables
WHERE table_name = 'domain'
