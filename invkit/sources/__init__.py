"""Readers for the layer tables and for landed CSV objects."""
