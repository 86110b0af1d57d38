"""DataFrame-to-DataFrame operators: baselines, nested query filters, changes, audits, merges."""
