"""Readers and writers for input tables, CSV deliveries, reports and versioned tables."""
