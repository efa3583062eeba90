"""Spark jobs for machine-vibration signals, shop-floor notes and sports results."""

__version__ = "0.1.0"
