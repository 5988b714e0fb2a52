"""DataFrame-in, DataFrame-out operators over rating tables."""
