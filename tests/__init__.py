"""Tests for the pitlake package."""
