"""Waveform sample analysis, per encounter and signal."""
