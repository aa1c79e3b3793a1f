"""Structured Streaming jobs over the message feed. All restart without data loss or duplicates.

No job uses a watermark: frames can arrive days late or be timestamped weeks in the future, and
must never be dropped.
"""
