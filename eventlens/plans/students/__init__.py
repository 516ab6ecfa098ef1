"""Per-class rolling aggregates over records that have an arrival order but no event time."""
