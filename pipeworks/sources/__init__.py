"""Readers with declared schemas and writers for the pipelines' tables and files."""
