"""Metrics by area, month, customer and device model that supplement the gold means."""
