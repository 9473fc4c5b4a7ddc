"""Entity resolution: deduplicate party records and group related cases."""
