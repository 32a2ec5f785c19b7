"""Models fitted to the recordings."""
