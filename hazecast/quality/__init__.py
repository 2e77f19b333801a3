"""Data-quality reports on the site catalog, the raw layer and the parsed feeds."""
