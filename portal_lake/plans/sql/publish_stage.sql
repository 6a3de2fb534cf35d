SELECT * FROM @published(@listed)
