"""GPS track metrics, cleaning and similarity search."""
