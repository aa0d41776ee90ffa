"""Data sources and sinks: input tables, feeds and committed output tables."""
