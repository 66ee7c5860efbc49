"""Trip tables and business reports from the lifecycle archive."""
