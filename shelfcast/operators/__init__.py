"""Composable DataFrame-to-DataFrame transformations, independent of storage paths.

Arguments named ``sales`` expect cleaned sales lines; those named ``raw_sales`` expect the raw extract, including duplicates.
"""
