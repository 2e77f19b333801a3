"""Dashboard tables: maps, trends, correlations and model accuracy."""
