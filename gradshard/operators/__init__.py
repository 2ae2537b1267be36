"""Table-level operators: data preparation, sharding, gradients, scoring, logs."""
