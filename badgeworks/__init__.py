"""badgeworks: access-control log analytics on Spark.

Loads badge-swipe exports, cleans them into one canonical event table and
computes summaries, trends, behaviour profiles, security scores and anomaly
findings as composable DataFrame operators.
"""

from badgeworks.session import build_session, checkpoint_dir
from badgeworks.tables import load, canonical

__all__ = ["build_session", "checkpoint_dir", "load", "canonical"]
