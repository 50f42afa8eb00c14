"""Sources and sinks: reading, normalizing, storing and exporting spans."""
