"""Readers and writers for tables, text, reports, saved models and versioned state."""
