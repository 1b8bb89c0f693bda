"""Look up a small set of keys in a large stored table using predicate pushdown.

A join, even a broadcast join, scans the whole table. A filter on literal keys is pushed down to the Parquet reader,
which skips every file, row group and page whose min/max statistics exclude all of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.skew import materialize_keys
from funnelworks.scratch import materialize
from funnelworks.session import session_settings
from funnelworks.sizing import PUSHDOWN_KEYS_CONF, get_size_setting

# Up to this threshold, Spark pushes down each value of an IN list. Above it, pages are skipped only by the list's range.
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
# Parquet recurses once per value of an IN list, so lists must stay short.
KEYS_PER_LIST = 200


def lookup_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `table` whose key is in `keys_df`, materialized to scratch space.

    `keys_df` must contain only the string key column. Falls back to a semi-join above `spark.funnelworks.pushedKeys` keys.
    """
    (key,), max_keys = keys_df.columns, get_size_setting(
        table.sparkSession, PUSHDOWN_KEYS_CONF
    )
    hex_keys = (
        keys_df.dropna()
        .distinct()
        .limit(max_keys + 1)
        .select(F.hex(key))
        .toArrow()[0]
        .to_pylist()
    )
    if len(hex_keys) > max_keys:
        return materialize(
            table.join(materialize_keys(keys_df), key, "semi").select(*table.columns),
            "fetched",
        )
    if not hex_keys:
        return table.limit(0)
    with session_settings(
        table.sparkSession, {IN_FILTER_THRESHOLD_CONF: KEYS_PER_LIST}
    ):
        return materialize(
            table.filter(
                _build_membership_predicate(
                    key, [f"string(X'{value}')" for value in sorted(hex_keys)]
                )
            ),
            "fetched",
        )


def _build_membership_predicate(key: str, literals: list[str]) -> str:
    """Build a SQL predicate that binary-searches sorted `literals` down to short IN lists, keeping per-row cost logarithmic."""
    if len(literals) <= KEYS_PER_LIST:
        return f"`{key}` IN ({', '.join(literals)})"
    lower = literals[: len(literals) // 2]
    upper = literals[len(literals) // 2 :]
    return f"(`{key}` < {upper[0]} AND {_build_membership_predicate(key, lower)} OR `{key}` >= {upper[0]} AND {_build_membership_predicate(key, upper)})"
