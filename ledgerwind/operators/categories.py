"""Label encoding for categorical string columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.ordering import with_position
from ledgerwind.runtime.frames import create_small_dataframe
from ledgerwind.runtime.scratch import materialize

MAX_BROADCAST_CATEGORIES = 10_000

_SCHEMA = "category string, code int, occurrences bigint"


@dataclass(frozen=True)
class CategoryIndex:
    """Map categories to zero-based codes by descending frequency, breaking ties by code point order.

    Categories are matched exactly. The codes match MLlib's ``StringIndexer``, but are kept in a lookup table
    (``category``, ``code``, ``occurrences``). Small tables are broadcast and larger ones use a shuffle join,
    so a high-cardinality column of dirty data cannot exhaust driver or executor memory.
    """

    codes: DataFrame
    size: int

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> CategoryIndex:
        counts_df = (
            rows.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("category"))
            .agg(F.count("*").alias("occurrences"))
        )
        sort_order = [F.desc("occurrences"), F.asc("category")]
        top_categories = counts_df.orderBy(*sort_order).take(
            MAX_BROADCAST_CATEGORIES + 1
        )
        if len(top_categories) <= MAX_BROADCAST_CATEGORIES:
            entries = [
                (category, code, occurrences)
                for code, (category, occurrences) in enumerate(top_categories)
            ]
            return cls(
                create_small_dataframe(rows.sparkSession, entries, _SCHEMA),
                len(entries),
            )
        indexed_df = with_position(counts_df, sort_order, "code")
        codes = materialize(
            indexed_df.select("category", F.col("code").cast("int"), "occurrences")
        )
        return cls(codes, codes.count())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryIndex:
        codes = spark.read.schema(_SCHEMA).parquet(folder)
        return cls(codes, codes.count())

    def save(self, folder: str) -> None:
        """Write the lookup table to a new folder so the same encoding can be applied to other data later."""
        self.codes.coalesce(1 + self.size // MAX_BROADCAST_CATEGORIES).write.parquet(
            folder
        )

    def encode(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Add an ``output`` column with each row's category code, or null for unseen categories."""
        return self._look_up(rows, column, "category", "code", output)

    def decode(self, rows: DataFrame, column: str, output: str) -> DataFrame:
        """Add an ``output`` column with the category for each row's code."""
        return self._look_up(rows, column, "code", "category", output)

    def _look_up(
        self, rows: DataFrame, column: str, key_col: str, value_col: str, output: str
    ) -> DataFrame:
        lookup_df = self.codes.select(
            F.col(key_col).alias("_given"), F.col(value_col).alias(output)
        )
        if self.size <= MAX_BROADCAST_CATEGORIES:
            lookup_df = F.broadcast(lookup_df)
        return rows.join(lookup_df, F.col(column) == F.col("_given"), "left").drop(
            "_given"
        )
