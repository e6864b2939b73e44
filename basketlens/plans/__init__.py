"""Whole jobs: load, merge, feature builds and reports that write tables."""
