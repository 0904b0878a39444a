"""Data sources and sinks: the API, the raw zone, the warehouse and exports."""
