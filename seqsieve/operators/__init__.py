"""DataFrame-to-DataFrame operators.

Unless documented otherwise, *sequences* have a unique ``seq_id`` and *patterns* a unique
``pattern_id``. Both have ``tokens``, a non-null array of non-null strings. Substring matching also
requires the raw ``line``.
"""
