"""Sources: landed message lines, CSV export lines, and the loader's own tables."""
