"""Table operators: DataFrame in, DataFrame out, composable with ``transform``."""
