"""Readers and writers of readings tables, CSV uploads and fixture text files."""
