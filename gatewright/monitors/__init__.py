"""Monitor feeds over time to detect issues that row-level checks cannot catch."""
