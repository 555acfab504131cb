"""Structured Streaming runs: the archive fed by landed responses, and the
inventory and manifest kept current from archive objects as they appear."""
