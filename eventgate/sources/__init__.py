"""Sources and sinks: the topic, the event table, the dead-letter sink and the progress log.

Each has a Kafka / table-format path where the connector is installed and a
stock-Spark path over Parquet and JSON files, which is the one tested here.
"""
