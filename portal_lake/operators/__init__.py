"""DataFrame-to-DataFrame transformations that never modify the lake."""
