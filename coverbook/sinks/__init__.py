"""Sinks that atomically replace stored tables and published reports."""
