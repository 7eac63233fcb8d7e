"""Fitted demand models. Each has a ``predict`` method that adds a ``predicted`` column to a feature DataFrame."""
