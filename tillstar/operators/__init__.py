"""DataFrame-to-DataFrame operators: cleaning, keyed merges, keys, dimensions, stars and reports."""
