"""Whole runs: the nightly catch-up, its resumption, and archive migration."""
