"""Sources and sinks: input tables, the data lake, HTTP APIs and the search index."""
