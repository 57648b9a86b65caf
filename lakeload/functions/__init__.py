"""Column-level helpers: name cleaning, JSON value kinds, timestamps, partition transforms."""
