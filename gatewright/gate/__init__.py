"""Data quality gate: validate a source, route each record to passed or quarantine, and log each rule's result."""
