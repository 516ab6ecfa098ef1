"""Parsing and classification of request URLs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of static assets, which do not count as pages.
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def is_static_asset(url: Column) -> Column:
    """Check whether the URL ends with a static asset extension (exact, case-sensitive match)."""
    return reduce(operator.or_, (url.endswith(suffix) for suffix in ASSET_SUFFIXES))


def site_section(url: Column) -> Column:
    """Return the first segment of the URL path, or an empty string if there is none."""
    path = F.substring_index(url, "?", 1)
    return F.split_part(path, F.lit("/"), F.lit(2))
