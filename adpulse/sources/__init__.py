"""Sources and sinks: the event topic and the stored layer tables."""
