SELECT object_key, dataset_id, verdict, declared_found FROM @file_verdicts(@listed)
