"""Sources and sinks: fixed-schema readers, landing, price pages, geometry and release files."""
