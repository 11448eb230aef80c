"""DataFrame-in, DataFrame-out operators: ordered scans, windows, lateness, keyed state, patterns and joins."""
