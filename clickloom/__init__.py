"""Funnel analysis, tracking audits, retention and KPIs for web and product events on Spark."""

__version__ = "0.1.0"
