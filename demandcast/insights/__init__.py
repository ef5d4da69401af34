"""Text summaries of monthly metrics, generated by a caller-supplied language model."""
