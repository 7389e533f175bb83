"""Readers and writers for stored tables and raw match documents."""
