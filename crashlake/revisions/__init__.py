"""Batch change data capture (CDC): apply a feed of updates, inserts and deletes to the published reports."""
