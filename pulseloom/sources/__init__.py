"""Readers for messages, hospital tables and prior exports."""
