SELECT DISTINCT * FROM descriptor_fetches
