"""Joins between a large table and a per-key lookup table, such as sample totals or gene statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.settings import get_max_broadcast_bytes, get_max_group_rows
from tallyseq.sources.scratch import checkpoint_with_metrics

# Above this many keys, use a semi join instead of an IN filter.
MAX_FILTER_VALUES = 1_000

# A hot key must account for more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32
_SIZE_EXPRESSIONS = {
    "string": "octet_length({0})",
    "binary": "octet_length({0})",
    "array<string>": "octet_length(concat_ws('', {0})) + 16 * size({0})",
    "array<binary>": "aggregate({0}, 0L, (total, item) -> total + coalesce(octet_length(item), 0) + 16)",
}


class Lookup:
    """A checkpointed lookup table of scalars and string or binary arrays, for joining to large tables.

    Lookups grow with the data and Spark cannot estimate the size of an aggregate, so the size is measured. If the
    lookup, or the subset a table needs, fits the broadcast limit, that table is not shuffled. Otherwise a shuffle
    join with salted hot keys is used. Any extra ``metrics`` are computed in the same pass as the checkpoint.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.frame, self.measured = checkpoint_with_metrics(
            lookup_df, n_rows=F.count("*"), n_bytes=_total_bytes(lookup_df), **metrics
        )
        self.n_rows, self.n_bytes = self.measured["n_rows"], self.measured["n_bytes"]

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_max_broadcast_bytes(self.frame.sparkSession)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        lookup = self
        if not lookup.fits_broadcast:
            key_counts_df = df.groupBy(*self.keys).agg(F.count("*").alias("_size"))
            key_counts_df, metrics = checkpoint_with_metrics(
                key_counts_df, n_keys=F.count("*"), n_rows=F.sum("_size")
            )
            # Prune unused keys. A catalogue, for example, lists many more samples than any one table contains.
            if metrics["n_keys"] < self.n_rows / 2:
                lookup = Lookup(
                    self.frame.join(key_counts_df, self.keys, "left_semi"), self.keys
                )
            if not lookup.fits_broadcast:
                return lookup._salted_join(
                    df, how, key_counts_df, metrics["n_rows"] or 0
                )
        return df.join(F.broadcast(lookup.frame), self.keys, how)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to keys in the lookup (single-column keys only). Small lookups allow predicate pushdown."""
        if self.n_rows > MAX_FILTER_VALUES:
            return self.attach(df, "left_semi")
        (key,) = self.keys
        return df.filter(
            F.col(key).isin([row[key] for row in self.frame.select(key).collect()])
        )

    def _salted_join(
        self, df: DataFrame, how: str, key_counts_df: DataFrame, n_rows: int
    ) -> DataFrame:
        """Join with each hot key salted in proportion to its row count, replicating lookup rows only for hot keys.

        The salt hashes the row and its source partition ID, so duplicate rows are distributed too. It must be
        deterministic across task retries, so it uses neither random numbers nor floating-point columns, whose
        last digits depend on summation order.
        """
        rows_per_salt = max(
            get_max_group_rows(df.sparkSession), n_rows // _MAX_HOT_KEYS
        )
        # Match keys by hash so that the null keys of an outer join are salted too.
        key_hash = F.xxhash64(*self.keys).alias("_key")
        hot_keys_df = (
            key_counts_df.filter(F.col("_size") > rows_per_salt)
            .groupBy(key_hash)
            .agg(F.max("_size").alias("_size"))
        )
        n_salts = F.coalesce(F.ceil(F.col("_size") / rows_per_salt), F.lit(1))

        def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_counts_df = side_df.select("*", key_hash).join(
                F.broadcast(hot_keys_df), "_key", "left"
            )
            return with_counts_df.select(*side_df.columns, salt.alias("_salt"))

        hash_cols = (
            name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
        )
        salted_df = with_salt(
            df, F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), n_salts)
        )
        replicated_df = with_salt(
            self.frame, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint(self._shuffled_strategy()), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _shuffled_strategy(self) -> str:
        """Choose a join hint. A hash join avoids sorting the large table if each lookup partition fits in memory."""
        spark = self.frame.sparkSession
        bytes_per_task = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if bytes_per_task <= get_max_broadcast_bytes(spark)
            else "merge"
        )


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table. See ``Lookup``."""
    return Lookup(lookup_df, keys).attach(df, how)


def _total_bytes(df: DataFrame) -> Column:
    fixed_size = str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    size_exprs = [
        f"coalesce({_SIZE_EXPRESSIONS[dtype].format(f'`{name}`')}, 0)"
        for name, dtype in df.dtypes
        if dtype in _SIZE_EXPRESSIONS
    ]
    return F.expr(f"coalesce(sum({' + '.join([fixed_size, *size_exprs])}), 0)")
