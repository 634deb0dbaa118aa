"""Reusable DataFrame -> DataFrame building blocks.

Input order carries meaning in the source data (the last map line wins, the
last position sample is final), and DataFrames have none, so every
order-sensitive operator here takes an explicit, unique order column such as
``seq`` or ``line_no`` instead of relying on ``first``/``last``.
"""
