"""Mix data sources according to target weights, using only DataFrame operations.

Sizes are summed per source, each source's target size is converted to a sampling rate, and documents are resampled
within their partitions. The source table is never collected to the driver, so sources can be as granular as web hosts.
If the table is too large to broadcast, rates are attached with a shuffle join that spreads skewed sources across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.staging import stage_lookup, stage
from tickerpress.llm.tables import create_literal_df, unique_column_name
from tickerpress.operators.ordering import number_rows


def count_words(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(named(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def source_key(source_col: str = "source") -> Column:
    """Wrap the source column in a struct to form the null-safe join key ``source_key``."""
    return F.struct(named(source_col).alias("source")).alias("source_key")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Sum ``size``, such as a word or token count, per ``source``. Null is its own source; null sizes count as 0."""
    total_size = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return stage(docs.groupBy(named(source_col).alias("source")).agg(total_size))


def assign_explicit_weights(
    sizes: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add each source's ``weight`` from ``weights``, falling back to ``default`` for unlisted sources."""
    weights_df = create_literal_df(
        sizes.sparkSession, list(weights.items()), "listed string, weight double"
    )
    joined = sizes.join(weights_df, F.col("source").eqNullSafe(F.col("listed")), "left")
    return stage(joined.drop("listed").fillna(default, "weight"))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle``, with sources sorted in code point order, nulls last."""
    numbered = number_rows(sizes, [F.asc_nulls_last("source")], "number")
    cycle_index = F.pmod(F.col("number") - 1, len(cycle)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    ).drop("number")


def compute_sampling_rates(
    weighted_sources: DataFrame, fraction: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate`` (target size / source size).

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    the source's size; the excess is redistributed to the other sources by weight, and is left unused only if all are
    capped. A source with zero size or without a positive weight gets a target and rate of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        total_size, capped_size, uncapped_weight = weighted_sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_size_per_weight = (
            (fraction * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(weight * size_per_weight, cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return weighted_sources.withColumns(
        {"target": target, "rate": F.least(rate, F.lit(float(max_repeats)))}
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of the seed and id, so it is consistent across reruns, task retries and duplicate rows. Rows
    with a null id are hashed by content. All columns are preserved. If set, ``copy_col`` holds the 1-based copy number
    and replaces any column with that name. Rows whose source is missing from ``rates`` are dropped, and empty input
    returns no rows.
    """
    rate_lookup = stage_lookup(rates.select(source_key(), "rate"), "source_key")
    sampling_key = F.coalesce(
        named(id_col).cast("string"), F.struct(*map(named, docs.columns)).cast("string")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 11) / 2**53
    )
    rate = F.col("rate")
    temp_col = unique_column_name(docs, "_copy_number")
    num_copies = (
        F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")
    ).cast("int")
    joined = rate_lookup.join_to(
        docs.select(
            source_key(source_col),
            uniform_hash.alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    mixed = joined.select(
        "row.*",
        F.explode(F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))).alias(
            temp_col
        ),
    )
    return mixed.withColumn(copy_col or temp_col, F.col(temp_col)).drop(temp_col)
