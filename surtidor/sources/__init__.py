"""Readers for the landed feed tables, XML feed files and report pages."""
