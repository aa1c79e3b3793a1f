"""Models that classify frames using waveform shape features."""
