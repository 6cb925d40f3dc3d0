"""Whole jobs (one refresh run, publishing) and the named queries."""
