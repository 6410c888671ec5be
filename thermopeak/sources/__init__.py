"""Data sources and sinks: stored feeds, brokers, logs and tables."""
