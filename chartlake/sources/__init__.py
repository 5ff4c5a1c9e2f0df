"""Sources and sinks: input tables, landing directories and persisted tables."""
