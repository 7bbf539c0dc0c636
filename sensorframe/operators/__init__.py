"""DataFrame operators: cleaning, lookups, valid-reading joins, statistics, models and merges."""
