"""Readers and writers: connection tables, delivered CSV lines, saved detectors, reports."""
