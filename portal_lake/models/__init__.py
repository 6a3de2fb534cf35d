"""Statistical models over descriptors, run logs and indicator tables."""
