"""Alert detection and reporting over the GPS archive."""
