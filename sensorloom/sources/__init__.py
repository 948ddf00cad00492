"""Sources and sinks: files, tables, models and Kafka."""
