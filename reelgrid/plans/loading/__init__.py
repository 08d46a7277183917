"""Text file import and export."""
