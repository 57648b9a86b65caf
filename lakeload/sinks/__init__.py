"""Table sinks: create-if-absent, conforming append, refresh, replace-by-source."""
