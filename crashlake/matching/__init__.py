"""Entity resolution for accidents, airframes, operators and countries.

These jobs avoid pairwise comparison. Records that share a match key are linked to one representative,
so the number of links is linear rather than quadratic in the group size.
"""
