"""As-of and nearest-time joins that avoid a per-key Cartesian product of probes and observations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from snapmart.functions.dates import to_micros, shift_timestamp, time_bucket
from snapmart.operators.joins import lookup_join
from snapmart.operators.ordered import with_running_aggregates


def greatest_as_of(
    probes: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each probe the maximum ``value_col`` observed for its key at or before ``time_col``.

    Both inputs must have the columns ``keys`` and ``time_col``. If ``value_col`` is a struct whose
    first field is the timestamp, this is a standard as-of join. Null keys and timestamps never
    match. The inputs are unioned into one timeline, so the cost is one sort, even for a hot key.
    """
    max_values = (
        observations.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        max_values.withColumn("_is_probe", lit(False)), allowMissingColumns=True
    )
    # The hash lets probes with the same key and timestamp be spread across several tasks.
    sort_keys = [time_col, "_is_probe", xxhash64(*probes.columns)]
    with_max = with_running_aggregates(
        timeline, keys, sort_keys, **{value_col: ("max", value_col)}
    )
    return with_max.filter("_is_probe").drop("_is_probe")


def nearest_in_time(
    probes: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    target_col: str,
    time_col: str,
    tolerance: timedelta,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Join each distinct probe to the observation whose ``time_col`` is nearest its ``target_col``.

    Probes with no match within ``tolerance`` (inclusive) are dropped. Ties go to the earlier
    observation, then to the smallest ``tiebreak``. Only observations in the two time buckets
    around a target are compared, so this works best when probes are spread out in time.
    """
    bucket_width = 2 * tolerance
    first_bucket = time_bucket(shift_timestamp(target_col, -tolerance), bucket_width)
    bucketed_probes = probes.withColumn(
        "_bucket", explode(array(first_bucket, first_bucket + 1))
    )
    bucketed_obs = observations.dropna(subset=list(keys)).withColumn(
        "_bucket", time_bucket(time_col, bucket_width)
    )
    distance = F.abs(unix_micros(time_col) - unix_micros(target_col))
    candidates = lookup_join(
        bucketed_obs, bucketed_probes, [*keys, "_bucket"], "inner"
    ).filter(distance <= to_micros(tolerance))
    value_cols = [name for name in observations.columns if name not in keys]
    nearest = min_by(struct(*value_cols), struct(distance, time_col, *tiebreak)).alias(
        "_best"
    )
    return (
        candidates.groupBy(*probes.columns)
        .agg(nearest)
        .select(*probes.columns, "_best.*")
    )
