"""Leg-level analysis of the 2018 trips."""
