"""DataFrame operators for decoding and formatting frames, and skew-tolerant relational steps."""
