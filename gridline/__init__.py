"""gridline: race analytics as Spark DataFrame jobs.

Flattens nested race feeds, derives season-to-date and recency features with
window functions, trains tree ensembles per track type, turns predicted
positions into winner and top-N probabilities, evaluates them race by race,
serves features for the next race and extracts sportsbook odds from saved pages.
"""

__all__ = ["session", "jobs"]
