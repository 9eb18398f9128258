"""Incremental jobs that process only new data and can be safely interrupted at any point."""
