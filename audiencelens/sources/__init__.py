"""Readers and writers: raw input tables, text outputs and versioned snapshots."""
