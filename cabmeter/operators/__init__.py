"""DataFrame-to-DataFrame operators: cleaning, features, selection, joins, ranks, splits, profiles, metrics."""
