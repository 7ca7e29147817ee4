"""Warehouse, graph, document and geography jobs for a treasure-hunting game, on Apache Spark."""
