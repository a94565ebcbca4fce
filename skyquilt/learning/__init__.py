"""Data-parallel training. Spark partitions the examples; tasks exchange only models and partial sums."""
