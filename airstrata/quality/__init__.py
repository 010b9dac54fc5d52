"""Data quality checks for raw input lines, deliveries, readings and the device catalog."""
