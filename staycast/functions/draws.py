"""Deterministic random draws derived from a row's key, stable across retries and file layouts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from staycast.functions.sql import literal


def uniform_draw(key: str, seed: int | str) -> Column:
    """Return a uniform value in [0, 1) from the MD5 of ``<seed>:<key>``, reproducible in any SQL engine."""
    digest = f"md5({literal(f'{seed}:')} || string({key}))"
    return expr(f"bigint(conv(left({digest}, 8), 16, 10)) / {2**32}")
