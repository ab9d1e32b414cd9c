"""DataFrame -> DataFrame operators over bars, levels, signals and curves."""
