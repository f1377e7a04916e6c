"""Readers for the screening tables and for landed CSV extract lines."""
