"""Operators that prepare text corpora for training language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and input text is never truncated.
- Operators that add columns preserve all others. An input column with the same name as an output is replaced.
- Empty input produces an empty result with the usual schema.
- Results are deterministic and independent of row order and partitioning, so failed tasks can be retried.

Nothing else in the library imports this package.
"""
