"""Warehouse orchestration: end-to-end refreshes and individual steps for a scheduler."""
