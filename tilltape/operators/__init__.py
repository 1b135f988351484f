"""Reusable, skew-resistant ``DataFrame -> DataFrame`` transformations. None sends a hot key to a single task."""
