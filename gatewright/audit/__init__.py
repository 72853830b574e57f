"""Audit log reporting and maintenance."""
