"""Readers and writers for the landing zone, the tables and the reports."""
