SELECT * FROM @described(@fetches) WHERE verdict NOT IN ('not_json', 'wrong_id')
