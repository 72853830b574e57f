"""Compile declarative rules into a single Spark plan that evaluates them all."""
