"""Per-symbol model training on Spark, and batch inference with user-supplied text models."""
