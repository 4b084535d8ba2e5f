"""Graph-stream operators: each a ``DataFrame -> DataFrame`` function."""
