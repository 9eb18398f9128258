"""Data sources and sinks: the results service, landing folders and stored tables."""
