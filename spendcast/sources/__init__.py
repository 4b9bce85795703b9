"""Readers for input tables and logs, and writers for results."""
