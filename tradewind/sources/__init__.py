"""Data sources and sinks: the city catalog, the weather service, topics, tables and databases."""
