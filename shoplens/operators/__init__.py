"""DataFrame operators: decoders, enrichers, aggregations and merges."""
