"""Column expressions for XML, timestamps and clinical values."""
