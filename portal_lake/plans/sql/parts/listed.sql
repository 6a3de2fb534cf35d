SELECT * FROM @described(datasets)
