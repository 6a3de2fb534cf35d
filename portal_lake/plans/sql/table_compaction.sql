SELECT * FROM @cast_projection
