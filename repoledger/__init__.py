"""Load, store and analyse the activity log of a code-hosting site with Spark."""

__version__ = "0.1.0"
