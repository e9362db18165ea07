"""Readers for landed tables and delivered files. Every reader declares its schema."""
