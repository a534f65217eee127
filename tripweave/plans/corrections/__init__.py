"""Incremental updates to the 2018 trips and their report as corrections arrive."""
