"""DataFrame transformations, from raw orders to anomaly scores.

Order-side operators (``dimensions`` to ``series``) use one column per dimension. Model-side
operators (``panel`` onwards) store the series key in a single struct column, ``series``. Struct
equality is null-safe per field, so every join and window on the key can reuse one partitioning.

Expressions that repeat over many columns are written as SQL strings, because every ``Column``
operation is a separate call into the JVM. Column names must therefore be plain identifiers.
"""
