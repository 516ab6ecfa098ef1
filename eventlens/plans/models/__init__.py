"""Predictive models trained on the click history."""
