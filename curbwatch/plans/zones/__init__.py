"""Trip reports for danger zones and traffic hotspots."""
