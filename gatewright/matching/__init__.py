"""Entity resolution: find records that refer to the same person under different keys."""
