"""Normalization, validation, updates and reporting for travel records."""
