"""The race data model and the jobs that populate its raw, curated and analytics zones."""
