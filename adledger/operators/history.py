"""SCD Type 2 versioning and as-of joins.

Both split each key's history into time buckets and do most of the work per bucket. Windows over
an entire key see only one or two rows per bucket, so their size is bounded by the time range,
even for hot keys.
"""

from pyspark.sql import DataFrame

from adledger.functions.times import time_bucket
from adledger.operators.relational import (
    with_columns,
    lookup_join,
    aggregate_by,
    union_all,
)

TIME_BUCKET_SECONDS = 60


def versions(
    changes: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Build contiguous SCD Type 2 versions from change records effective at ``time_column``.

    There must be at most one record per key and timestamp. A record that repeats the previous
    value does not start a new version. ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    bucket_window = f"PARTITION BY {key}, _slice ORDER BY valid_from"
    bucketed_changes = changes.selectExpr(
        key,
        value_column,
        f"{time_column} AS valid_from",
        f"{time_bucket(time_column, TIME_BUCKET_SECONDS)} AS _slice",
    )
    flagged_changes = with_columns(
        bucketed_changes,
        _first=f"row_number() OVER ({bucket_window}) = 1",
        _repeats=f"lag({value_column}) OVER ({bucket_window}) <=> {value_column}",
    )
    intervals = with_columns(
        flagged_changes.filter("_first OR NOT _repeats"),
        valid_to=f"lead(valid_from) OVER ({bucket_window})",
    )

    # Only the first and last intervals in a bucket can cross a bucket boundary.
    is_boundary = "_first OR valid_to IS NULL"
    key_window = f"PARTITION BY {key} ORDER BY valid_from"
    boundary_intervals = with_columns(
        intervals.filter(is_boundary),
        _opens=f"""NOT _first OR row_number() OVER ({key_window}) = 1
                   OR NOT lag({value_column}) OVER ({key_window}) <=> {value_column}""",
        _ends=f"""coalesce(valid_to, IF(lead({value_column}) OVER ({key_window}) <=> {value_column},
                                        NULL, lead(valid_from) OVER ({key_window})))""",
    )
    merged_intervals = with_columns(
        boundary_intervals, valid_to=f"min(_ends) OVER ({key_window} DESC)"
    ).filter("_opens")
    return union_all(
        [intervals.filter(f"NOT ({is_boundary})"), merged_intervals]
    ).selectExpr(
        key, "valid_from", "valid_to", value_column, "valid_to IS NULL AS is_current"
    )


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Add ``value_column`` as of each event's ``time_column``, and ``current_<value_column>``.

    ``history`` has one row per key and ``valid_from``, valid until the key's next row. An event at
    the exact time of a change gets the new value. Each event joins to a single row for its time
    bucket, avoiding a fan-out across all versions of its key. ``events`` is read twice.
    """
    events = with_columns(events, _slice=time_bucket(time_column, TIME_BUCKET_SECONDS))
    changes = history.selectExpr(
        key,
        f"{time_bucket('valid_from', TIME_BUCKET_SECONDS)} AS _slice",
        f"struct(valid_from, {value_column}) AS change",
    )
    event_buckets = events.selectExpr(key, "_slice").filter(f"{key} IS NOT NULL")
    buckets = aggregate_by(
        union_all([changes, event_buckets]),
        [key, "_slice"],
        _changes="sort_array(collect_list(change))",
    )
    last_change_template = f"""last(try_element_at(_changes, -1), true) OVER (
        PARTITION BY {key} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND {{end}})"""
    buckets = with_columns(
        buckets,
        _before=last_change_template.format(end="1 PRECEDING"),
        _current=last_change_template.format(end="UNBOUNDED FOLLOWING"),
    )
    bucket_match_expr = f"try_element_at(filter(_changes, change -> change.valid_from <= {time_column}), -1)"
    return lookup_join(events, buckets, [key, "_slice"]).selectExpr(
        "* EXCEPT (_slice, _changes, _before, _current)",
        f"coalesce({bucket_match_expr}, _before).{value_column} AS {value_column}",
        f"_current.{value_column} AS current_{value_column}",
    )
