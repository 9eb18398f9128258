"""Data quality reports on data that is quarantined, rejected, overwritten or silently dropped during loads."""
