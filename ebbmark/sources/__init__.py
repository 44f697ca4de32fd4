"""Readers for landed API responses, series catalogs and directories of Parquet tables."""
