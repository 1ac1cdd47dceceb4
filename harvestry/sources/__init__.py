"""Table readers, seed parsing and sinks."""
