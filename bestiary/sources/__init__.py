"""Data sources and sinks: the web service, landing folders, snapshots and tables."""
