-- Adds doc: raw_json if it is a JSON object, else null.
SELECT *, CASE WHEN json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_json AS JSON) END AS doc
FROM $rows
