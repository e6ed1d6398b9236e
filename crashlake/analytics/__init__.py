"""Crash analytics: trends, rankings, operator safety records, routes and narratives.

Functions that take ``crashes`` expect the output of ``crashlake.warehouse.curation.dated_crashes``.
"""
