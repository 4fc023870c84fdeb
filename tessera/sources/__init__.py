"""Readers for the raw tables, daily partitions and the message log."""
