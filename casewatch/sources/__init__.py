"""Sources and sinks: the message log, stored tables, the state store and outbound topics."""
