-- Adds everything that is read from a descriptor: labels, locations, typed columns and the verdict.
WITH typed AS (
    SELECT *,
        list_transform(
            CASE WHEN json_type(doc, '$.columns') = 'ARRAY' THEN json_extract(doc, '$.columns[*]') ELSE [] END,
            lambda entry, ordinal: {
                ordinal: ordinal::INTEGER,
                field_name: entry ->> '$.fieldName',
                source_type: entry ->> '$.dataTypeName',
                sample_size: CASE WHEN json_type(entry, '$.cachedContents.top') = 'ARRAY'
                    THEN json_array_length(entry, '$.cachedContents.top')::INTEGER END,
                spark_type: CASE (entry ->> '$.dataTypeName')
                    WHEN 'number' THEN CASE
                        WHEN json_type(entry, '$.cachedContents.top') = 'ARRAY'
                            AND json_array_length(entry, '$.cachedContents.top') = len(list_filter(
                                json_extract_string(entry, '$.cachedContents.top[*].item'),
                                lambda item: regexp_full_match(item, ' *[+-]?[0-9]+ *')
                                    AND TRY_CAST(item AS BIGINT) IS NOT NULL))
                        THEN 'bigint' ELSE 'double' END
                    WHEN 'date' THEN 'timestamp_ntz'
                    WHEN 'boolean' THEN 'boolean'
                    ELSE 'string' END
            }) AS entries
    FROM @parsed($rows)
)
SELECT *,
    list_filter(entries, lambda entry: entry.field_name IS NOT NULL) AS fields,
    [entry.field_name FOR entry IN entries IF entry.field_name IS NOT NULL] AS field_names,
    doc ->> '$.name' AS title,
    doc ->> '$.description' AS description,
    coalesce(doc ->> '$.license.name', 'Unknown') AS license_name,
    CASE WHEN regexp_full_match((doc -> '$.publicationDate')::VARCHAR, '-?[0-9]+')
        AND TRY_CAST(doc ->> '$.publicationDate' AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp((doc ->> '$.publicationDate')::BIGINT * 1000000) END AS pub_date,
    doc ->> '$.modifyingViewUid' AS parent_id,
    replace(dataset_id, '-', '_') AS table_name,
    'delta/' || portal || '/' || dataset_id AS table_path,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN (doc ->> '$.id') IS DISTINCT FROM dataset_id THEN 'wrong_id'
        WHEN NOT regexp_full_match(dataset_id, '[a-z0-9-]+') OR portal IN ('', '.', '..') OR contains(portal, '/')
            THEN 'unsafe_name'
        WHEN len(entries) = 0 THEN 'no_columns'
        WHEN list_unique([lower(nullif(entry.field_name, '')) FOR entry IN entries]) < len(entries) THEN 'bad_field'
        ELSE 'ok'
    END AS verdict
FROM typed
