"""Sources and sinks: survey tables, raw export lines and saved result text."""
