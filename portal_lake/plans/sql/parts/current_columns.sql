SELECT portal, dataset_id, unnest(entries, recursive := true) FROM @current_descriptors
