-- One row per column of each dataset that is safe to load.
SELECT portal, dataset_id, unnest(entries, recursive := true) FROM $rows WHERE verdict = 'ok'
