"""Skew-resistant DataFrame operators that distribute hot keys evenly across the cluster."""
