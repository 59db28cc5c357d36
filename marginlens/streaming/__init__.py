"""Structured Streaming jobs over arriving invoices."""
