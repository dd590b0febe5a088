"""Readers and writers for input tables, text files, JSON exports, reports and persisted state."""
