SELECT dataset_id, portal, staged.raw_json FROM datasets LEFT JOIN @staged_descriptors AS staged USING (dataset_id)
