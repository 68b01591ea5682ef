"""Sources and sinks: fleet tables with declared schemas, CSV/JSON IO, synthetic tables."""
