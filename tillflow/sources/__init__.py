"""Readers of landed bytes: paths, archives, CSV and workbook grids, mail, canonical CSV."""
