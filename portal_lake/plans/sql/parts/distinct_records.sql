SELECT DISTINCT portal, dataset_id, row_id, record_json AS raw_json FROM portal_records
