"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and packing.

Operators take and return DataFrames, and :mod:`yieldgap.llm.queries` runs each of them on a dataset. They read
only their specified input columns, so extra columns have no effect, regardless of name. Null text is treated as
empty, and empty input returns an empty result. Nothing else in the library depends on this package.
"""
