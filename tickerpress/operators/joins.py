"""Many-to-one joins that handle lookup tables of any size and key skew on the left side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickerpress.operators.skew import SALT, salt_hot_keys
from tickerpress.scratch import materialize_with_metrics
from tickerpress.session import broadcast_budget

_SLOT_BYTES = 8


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's size in bytes beyond its fixed-width row slot. Return ``None`` for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value).cast("bigint") + _SLOT_BYTES
    elif isinstance(data_type, StructType):
        field_sizes = (
            _variable_bytes(value[field.name], field.dataType) for field in data_type
        )
        fixed_size = F.lit(_SLOT_BYTES * (len(data_type) + 1)).cast("bigint")
        size = sum(
            (field_size for field_size in field_sizes if field_size is not None),
            fixed_size,
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes(F.map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        size = (F.array_size(value).cast("bigint") + 2) * _SLOT_BYTES
        if isinstance(
            element_type, (StringType, BinaryType, StructType, MapType, ArrayType)
        ):
            size = F.aggregate(
                value,
                size,
                lambda acc, element: acc + _variable_bytes(element, element_type),
            )
    else:
        return None
    return F.coalesce(size, F.lit(0))


class Lookup:
    """A lookup table with few rows per key, materialized for reuse and sized to choose a join strategy.

    Additional ``aggregates`` are computed in the same pass and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **aggregates: Column):
        row_bytes = _variable_bytes(F.struct("*"), table.schema)
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            table, size=F.sum(row_bytes), **aggregates
        )
        self.is_empty = not self.measured["size"]
        self.fits_broadcast = (self.measured["size"] or 0) <= broadcast_budget(
            table.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it fits, otherwise a sort-merge hint. Sufficient for unskewed joins."""
        return self.table.hint("broadcast" if self.fits_broadcast else "merge")

    def join_to(
        self,
        df: DataFrame,
        how: str = "inner",
        sized_like: DataFrame | None = None,
        count: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup, using a broadcast join if it fits and a salted join otherwise.

        To avoid a second pass over an expensive ``df``, hot keys can be detected from a proxy table, ``sized_like``,
        or from ``count``, a lookup column holding each key's row count. Streams are never salted because their keys
        cannot be counted in advance.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}.")
        if self.fits_broadcast or df.isStreaming:
            return df.join(self.hinted, self.keys, how)
        salted_df, replicated_df = salt_hot_keys(
            df, self.table, self.keys, sized_like, count
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, SALT], how
        ).drop(SALT)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key values, such as features, labels or group metrics, to ``df``. See :class:`Lookup`."""
    return Lookup(lookup_df, keys).join_to(df, how)


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    update_keys: Lookup,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``updates_df`` into a table with unique keys, using ``merge_fn`` to reduce rows to one per key.

    If ``update_keys`` can be broadcast, unmatched target rows pass through without a shuffle.
    """
    if not update_keys.fits_broadcast or not target_df.inputFiles():
        return merge_fn(target_df.unionByName(updates_df))
    merged_df = merge_fn(
        update_keys.join_to(target_df, "left_semi").unionByName(updates_df)
    )
    return merged_df.unionByName(update_keys.join_to(target_df, "left_anti"))


def label_symbols(df: DataFrame, tracked_df: DataFrame) -> DataFrame:
    """Add ``kind`` and ``display_name``, which are null for untracked symbols.

    ``tracked_df`` is a stored table, so Spark knows its size and can broadcast it without a hint.
    """
    return df.join(tracked_df, "symbol", "left")
