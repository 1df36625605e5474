"""Readers and writers: captured tables, queue entries, seeds, stage tables and feeds."""
