"""Payment audits and fraud detection."""
