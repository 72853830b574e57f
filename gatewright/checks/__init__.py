"""Diagnostic checks that go beyond rules by reporting both which rows are invalid and why.

Functions take the id column or columns that identify an ingested row. These are carried into the
result, and rows that were ingested twice are reported or counted once.
"""
