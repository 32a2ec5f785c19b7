"""DataFrame operators that run in parallel regardless of the length of any single recording."""
