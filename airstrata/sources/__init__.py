"""Data sources and sinks: the API, the data lake layers and the history table."""
