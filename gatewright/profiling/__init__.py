"""Exact and approximate data profiling, used as a starting point for writing rules."""
