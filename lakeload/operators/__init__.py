"""DataFrame operators: range lookups, schema typing and validation, inference, stream maps."""
