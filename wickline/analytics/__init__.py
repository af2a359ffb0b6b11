"""Market analytics over the latest version of each hourly row."""
