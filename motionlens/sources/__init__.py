"""Sources and sinks: tables, topic records and their file stand-ins."""
