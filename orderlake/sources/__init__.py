"""Readers and writers: tables, CSV exports, landed stream files and the clean lake."""
