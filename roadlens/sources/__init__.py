"""Sources and sinks: stored tables, CSV inputs and outputs, the path manifest and catalog tables."""
