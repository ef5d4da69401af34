"""Operators that turn raw documents into training data for language models.

They share these conventions:

- IDs are integers. Null IDs sort last.
- Words are delimited by ASCII whitespace. Null text contains no words.
- Operators that return their input columns overwrite any with the same name as an output
  column and pass the rest through unchanged.
- Intermediate results are written to ``spark.checkpoint.dir`` so that jobs can recover from
  executor loss.
"""
