"""DataFrame-to-DataFrame operators, grouped by dataset."""
