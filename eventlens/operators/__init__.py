"""Generic DataFrame transformations that are independent of any particular feed."""
