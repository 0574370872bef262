"""Lookup table joins: a broadcast join if the table is small, otherwise a salted sort-merge join."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.columns import unique_column_name
from newsloom.operators.partitioning import find_hot_keys, task_count
from newsloom.session import materialize

MAX_BROADCAST_BYTES = 32 << 20
_FIXED_ROW_BYTES = 96


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per join key, and its estimated size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, payload_bytes: Column | int = 0) -> LookupTable:
        """Materialize ``df`` and estimate its size. ``payload_bytes`` is the size of a row's strings and arrays."""
        materialized = materialize(df)
        total_bytes = F.sum(lit(payload_bytes).cast("bigint") + _FIXED_ROW_BYTES)
        return cls(materialized, materialized.agg(total_bytes).first()[0] or 0)

    def join(self, facts: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
        """Join ``facts``, whose keys may be skewed, to this table. Supports inner, left, semi and anti joins."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return facts.join(broadcast(self.rows), list(keys), how)
        key_hash = xxhash64(*keys)
        hot_keys = find_hot_keys(facts.select(key_hash.alias("key")), "key")
        n_salts = when(
            key_hash.isin(hot_keys), task_count(facts.sparkSession)
        ).otherwise(1)
        salt_column = unique_column_name(facts, "_salt")
        salted_facts = facts.withColumn(
            salt_column, pmod(spark_partition_id(), n_salts)
        )
        replicated_lookup = self.rows.withColumn(
            salt_column, explode(sequence(lit(0), n_salts - 1))
        )
        return salted_facts.join(
            replicated_lookup.hint("merge"), [*keys, salt_column], how
        ).drop(salt_column)

    def attach(
        self,
        df: DataFrame,
        key: Column,
        build_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the columns from ``build_columns(match)`` to ``df``, avoiding name collisions in the join.

        ``match`` is a struct of the lookup row whose first column equals ``key``, or null if there is none.
        """
        key_column = unique_column_name(df, "_key")
        match_column = unique_column_name(df, "_found")
        packed = self.rows.select(
            col(self.rows.columns[0]).alias(key_column), struct("*").alias(match_column)
        )
        joined = LookupTable(packed, self.n_bytes).join(
            df.withColumn(key_column, key), key_column, how="left"
        )
        return joined.withColumns(dict(build_columns(col(match_column)))).drop(
            key_column, match_column
        )

    def exclude(self, df: DataFrame, key: Column) -> DataFrame:
        """Anti join: drop the rows of ``df`` whose ``key`` appears in this table's first column."""
        key_column = unique_column_name(df, "_key")
        keys = LookupTable(
            self.rows.select(col(self.rows.columns[0]).alias(key_column)), self.n_bytes
        )
        return keys.join(df.withColumn(key_column, key), key_column, how="anti").drop(
            key_column
        )
