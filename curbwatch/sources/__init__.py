"""Sources for reading topics and the tables in a data directory."""
