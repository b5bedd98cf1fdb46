-- The checked columns of each file, as name:type; a ! marks a required one.
WITH declared (file_name, specs) AS (
    VALUES
        ('VOCABULARY.csv', [
            'vocabulary_id:text!', 'vocabulary_name:text!', 'vocabulary_concept_id:bigint!'
        ]),
        ('DOMAIN.csv', ['domain_id:text!', 'domain_name:text!', 'domain_concept_id:bigint!']),
        ('CONCEPT_CLASS.csv', [
            'concept_class_id:text!', 'concept_class_name:text!', 'concept_class_concept_id:bigint!'
        ]),
        ('RELATIONSHIP.csv', [
            'relationship_id:text!', 'relationship_name:text!', 'is_hierarchical:text!',
            'defines_ancestry:text!', 'reverse_relationship_id:text!',
            'relationship_concept_id:bigint!'
        ]),
        ('CONCEPT.csv', [
            'concept_id:bigint!', 'concept_name:text!', 'domain_id:text!', 'vocabulary_id:text!',
            'concept_class_id:text!', 'concept_code:text!', 'valid_start_date:date!',
            'valid_end_date:date!'
        ]),
        ('CONCEPT_RELATIONSHIP.csv', [
            'concept_id_1:bigint!', 'concept_id_2:bigint!', 'relationship_id:text!',
            'valid_start_date:date!', 'valid_end_date:date!'
        ]),
        ('CONCEPT_ANCESTOR.csv', [
            'ancestor_concept_id:bigint!', 'descendant_concept_id:bigint!',
            'min_levels_of_separation:int!', 'max_levels_of_separation:int!'
        ]),
        ('CONCEPT_SYNONYM.csv', ['concept_synonym_name:text']),
        ('DRUG_STRENGTH.csv', [
            'drug_concept_id:bigint!', 'ingredient_concept_id:bigint!', 'amount_value:double',
            'amount_unit_concept_id:bigint', 'numerator_value:double',
            'numerator_unit_concept_id:bigint', 'denominator_value:double',
            'denominator_unit_concept_id:bigint', 'box_size:int', 'valid_start_date:date!',
            'valid_end_date:date!'
        ])
),
cells AS (
    SELECT
        * EXCLUDE (field, texts),
        split_part(spec, ':', 1) AS declared_name,
        trim(field[declared_name], ' ') AS cell,
        CASE rtrim(split_part(spec, ':', 2), '!')
            WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?[0-9]+')
                AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN 'int' THEN regexp_full_match(cell, '[+-]?[0-9]+')
                AND try_cast(cell AS INT) IS NOT NULL
            WHEN 'double'
                THEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE
            WHEN 'date' THEN regexp_full_match(cell, '[0-9]{8}') AND cell >= '0001'
                AND try_strptime(cell, '%Y%m%d') IS NOT NULL
        END AS fits,
        CASE
            WHEN overlong THEN 1
            WHEN cell IS NULL THEN if(ends_with(spec, '!'), 2, NULL)
            WHEN NOT fits THEN 3
        END AS severity
    FROM $vocabulary_fields
    JOIN (
        SELECT file_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS place
        FROM declared
    ) USING (file_name)
)
SELECT
    file_id,
    line_no,
    release_date,
    file_name,
    ['extra_fields', 'missing_required', 'bad_value'][min(severity)] AS fault,
    first(if(overlong, NULL, declared_name) ORDER BY severity, place) AS column_name
FROM cells
WHERE severity IS NOT NULL
GROUP BY file_id, line_no, release_date, file_name
