"""The pipeline from raw reports to the star schema: landing, curation, the catalog table and the models."""
