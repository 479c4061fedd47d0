"""Streaming jobs over the live line feed and a watched workbook folder."""
