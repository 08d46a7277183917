"""Table-level sorting, joins, row numbering and reconciliation."""
