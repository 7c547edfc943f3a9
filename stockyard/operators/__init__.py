"""Operators Spark lacks, built from DataFrame primitives.

- :mod:`latest` -- latest value per key as a combinable aggregate.
- :mod:`asof` -- as-of join (backward or forward, strict or not).
- :mod:`topk` -- salted top-k per key.
- :mod:`graph` -- connected components and ancestor closure by iterated joins.
"""
