"""Item view and purchase analytics."""
