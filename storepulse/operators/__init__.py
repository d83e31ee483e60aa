"""Reusable DataFrame operators: keyed dedup, hour filling, upserts, ranking,
sliding windows and interval joins."""
