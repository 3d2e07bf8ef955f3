"""Sources and sinks: landed files, web pages, JSON payloads and catalog tables."""
