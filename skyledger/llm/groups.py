"""Add group-level aggregates to rows, using salting to handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

NUM_SALTS = 63


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_source_col: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add `aggregates` computed per `key` to each row, keeping only groups that satisfy `having`.

    A window function would send each group to a single task. Instead, groups are partially aggregated
    before the shuffle and joined back on the key plus a salt derived from `salt_source_col`. Each
    aggregate row is replicated only for the salts present in its group, so small groups add no overhead.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(salt_source_col), lit(NUM_SALTS)))
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(
            expr("bit_or(shiftleft(1L, salt)) AS salts"),
            *map(_alias_column, aggregates.items()),
        )
        .filter(having)
        .withColumn(
            "salt",
            expr(
                f"explode(filter(sequence(0, {NUM_SALTS - 1}), s -> bit_get(salts, s) = 1))"
            ),
        )
    )
    return salted_df.join(aggregated_df, [key, "salt"]).select(*df.columns, *aggregates)


def _alias_column(item: tuple[str, Column]) -> Column:
    name, column = item
    return column.alias(name)
