"""Data quality checks for records that are corrupt, invalid, dropped or overwritten before gold."""
