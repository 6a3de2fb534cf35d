SELECT * FROM @good_fetches
QUALIFY row_number() OVER (PARTITION BY portal, dataset_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
