"""Data quality audits for the extracts, the raw feed and the loads."""
