"""Read-only reports on music, listeners and app usage."""
