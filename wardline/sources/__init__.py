"""Data sources and sinks: tables, message logs, export files and scratch space."""
