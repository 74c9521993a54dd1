"""Data sources and sinks: input tables, the event topic and the warehouse."""
