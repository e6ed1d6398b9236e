"""Data quality checks for unparseable values, misleading curation defaults and duplicate records."""
