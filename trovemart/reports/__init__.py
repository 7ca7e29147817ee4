"""Analytical reports over the warehouse and source tables."""
