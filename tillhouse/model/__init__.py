"""Warehouse data model: table schemas and business entity definitions."""
