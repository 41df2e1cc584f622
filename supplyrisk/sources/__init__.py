"""Readers, conformers and sinks for the supplier and record tables."""
