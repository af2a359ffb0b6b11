"""Models fitted on the current hourly rows."""
