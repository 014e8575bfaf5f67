"""Speed layer: per-micro-batch decoding, metrics and stateful running metrics."""
