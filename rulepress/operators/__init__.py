"""DataFrame operators with no game-specific logic. None collects a whole group in one task."""
