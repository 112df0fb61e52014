"""Data sources and sinks: tables, topics and image folders."""
