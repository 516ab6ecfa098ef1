"""Shop traffic metrics: page views, unique visitors and sessions."""
