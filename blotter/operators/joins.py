"""Join strategies by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Caller-facing strategy names and the Spark join hints they map to.
JOIN_HINTS = {
    "none": None,
    "broadcast": "broadcast",
    "merge": "merge",
    "shuffle_hash": "shuffle_hash",
    "nested_loop": "shuffle_replicate_nl",
}


def with_strategy(df: DataFrame, strategy: str | None) -> DataFrame:
    """``df`` hinted so that a join with it uses ``strategy``."""
    key = strategy or "none"
    if key not in JOIN_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; "
                         f"choose one of {', '.join(JOIN_HINTS)}")
    hint = JOIN_HINTS[key]
    return df.hint(hint) if hint else df
