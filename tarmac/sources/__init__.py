"""Sources and sinks: feed readers, monitoring tables, catalog tables and file sinks."""
