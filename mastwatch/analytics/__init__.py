"""Network analytics as DataFrame transformations, independent of storage paths."""
