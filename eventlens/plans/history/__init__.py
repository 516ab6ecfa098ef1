"""Jobs that keep the click history and its derived tables up to date."""
