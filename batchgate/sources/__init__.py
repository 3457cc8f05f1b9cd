"""Sources and sinks: landed topic dumps, live feeds and the report topic."""
