-- Stored rows and changes; age 1 is the last version of a row.
SELECT *, row_number() OVER (
    PARTITION BY portal, dataset_id, row_id ORDER BY updated_at DESC, change_id DESC NULLS LAST) AS age
FROM (
    SELECT portal, dataset_id, row_id, updated_at, change_id, is_deleted, record_json FROM record_changes
    UNION
    SELECT portal, dataset_id, row_id, updated_at, NULL, false, record_json FROM portal_records
)
