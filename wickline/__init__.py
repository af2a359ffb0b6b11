"""PySpark pipelines that transform raw exchange API pages into wide hourly rows of perpetual-futures market data."""
