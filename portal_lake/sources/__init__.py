"""Sources and sinks for portals, file storage and lake tables."""
