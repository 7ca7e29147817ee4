"""Country and city data: XML import, reconciliation with the source tables, and duplicate detection."""
