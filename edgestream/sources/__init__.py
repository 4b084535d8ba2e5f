"""Readers for the raw logs and record folders, batch and streaming."""
