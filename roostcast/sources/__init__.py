"""Sources and sinks: the weather service, topics, the JSON lake, databases and Parquet tables."""
