"""Helpers that build inputs and compare results."""
