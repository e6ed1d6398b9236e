"""Data lake maintenance: catalog partition reconciliation, file schemas, layouts and compaction."""
