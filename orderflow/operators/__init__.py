"""DataFrame-to-DataFrame operators: decoding, models, marts, quality rules,
metrics and order analytics."""
