"""Readers for the typed tables, delimited line deliveries and zip archives."""
