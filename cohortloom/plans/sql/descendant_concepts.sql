SELECT DISTINCT
    below.descendant_concept_id AS concept_id,
    concept.concept_name,
    concept.concept_id IS NOT NULL AND concept.invalid_reason IS NULL AS is_valid
FROM concept_ancestor AS below
LEFT JOIN concept ON concept.concept_id = below.descendant_concept_id
WHERE below.ancestor_concept_id = 4068155
