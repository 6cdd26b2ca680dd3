"""Data sources and sinks: input tables, stored tables and message topics."""
