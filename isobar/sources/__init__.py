"""Readers and writers for station data."""
