"""Data sources and sinks: extracts, landing directories and warehouse tables."""
