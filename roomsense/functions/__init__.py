"""Column-level helpers: value and time parsing, buckets, list literals, scoring."""
