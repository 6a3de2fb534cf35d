-- The loadable datasets that share their title, but for a closing year, with another of their portal.
SELECT portal, dataset_id, entries, regexp_replace(title, ' [0-9]{4}\z', '') AS series_title
FROM @current_descriptors
WHERE verdict = 'ok' AND json_type(TRY_CAST(raw_json AS JSON), '$.name') = 'VARCHAR'
QUALIFY count(*) OVER (PARTITION BY portal, series_title) > 1
