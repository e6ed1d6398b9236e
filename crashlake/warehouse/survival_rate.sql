SELECT *, survivors / nullif(aboard, 0) * 100 AS survival_rate FROM survival_counts
