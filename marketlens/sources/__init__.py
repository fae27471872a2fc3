"""Reading the marketplace tables and writing derived tables."""
