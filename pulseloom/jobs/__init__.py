"""Batch jobs that write exports, apply corrections and maintain tables."""
