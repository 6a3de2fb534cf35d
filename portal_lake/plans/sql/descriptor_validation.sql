SELECT fetch_id, portal, dataset_id, verdict FROM @described(@fetches)
