"""Jobs that build, repair and audit the archive tables."""
