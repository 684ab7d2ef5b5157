"""I/O helpers for reading raw sources and persisting derived data."""
