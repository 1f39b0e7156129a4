"""DataFrame operators: labels, metrics, ordering, sampling, batching, checks."""
