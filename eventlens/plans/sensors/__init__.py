"""Temperature statistics and alerts."""
