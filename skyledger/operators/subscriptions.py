"""Resolve active subscriptions and join per-location forecasts to subscribers.

Reports are computed once per location and only then joined to subscribers, so the cost of
processing the history does not grow with a location's subscriber count.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.runtime import checkpoint, get_task_count
from skyledger.schemas import SUBSCRIPTION_KEY
from skyledger.sources.tables import InputTables

IS_ACTIVE = "is_activated = 1"
SUBSCRIBERS_PER_SHARD = 2_000
MAX_SHARDS_PER_TASK = 4
# Caps the size of the broadcast table of salted locations. A location beyond the cap is joined
# without salting, and holds less than 1 / MAX_SHARDED_LOCATIONS of all subscriptions.
MAX_SHARDED_LOCATIONS = 10_000


@dataclass(frozen=True)
class Audience:
    """Users, locations and the subscriptions between them.

    A (user, location) pair is *active* if any of its subscription rows is activated and both the
    user and the location exist. Duplicate subscription rows never produce duplicate pairs.
    """

    users: DataFrame
    subscriptions: DataFrame
    locations: DataFrame
    subscribers_per_shard: int = SUBSCRIBERS_PER_SHARD
    settled_pairs: DataFrame | None = None

    @classmethod
    def of(cls, tables: InputTables) -> "Audience":
        """Create an unfiltered audience from the input tables."""
        return cls(tables.users, tables.subscriptions, tables.locations)

    def matching(
        self, user_name: str | None = None, country: str | None = None
    ) -> "Audience":
        """Filter the audience by exact match on `user_name` and `country`, where given."""
        users, locations = self.users, self.locations
        if user_name is not None:
            users = users.filter(col("user_name") == user_name)
        if country is not None:
            locations = locations.filter(col("country") == country)
        return replace(self, users=users, locations=locations, settled_pairs=None)

    def settled(self) -> "Audience":
        """Return a copy with the active pairs checkpointed, for jobs that reuse them."""
        return replace(
            self, settled_pairs=checkpoint(self.pairs("user_name", "email", "country"))
        )

    def pairs(self, *columns: str) -> DataFrame:
        """Return the active pairs with the requested `columns`: any of `user_name`, `email` and `country`."""
        if self.settled_pairs is not None:
            return self.settled_pairs.select(*SUBSCRIPTION_KEY, *columns)
        active_pairs = (
            self.subscriptions.filter(IS_ACTIVE).select(*SUBSCRIPTION_KEY).distinct()
        )
        return self._known(active_pairs).select(*SUBSCRIPTION_KEY, *columns)

    def listing(self) -> DataFrame:
        """Return the active pairs with user name, email, country, active row count and a conflict flag."""
        active_row_count = count_if(expr(IS_ACTIVE))
        pair_stats = self.subscriptions.groupBy(*SUBSCRIPTION_KEY).agg(
            active_row_count.alias("active_rows"),
            (count("*") > active_row_count).alias("contradicted"),
        )
        return self._known(pair_stats.filter("active_rows > 0")).select(
            *SUBSCRIPTION_KEY,
            "user_name",
            "email",
            "country",
            "active_rows",
            "contradicted",
        )

    def recipients(self) -> DataFrame:
        """Return the active pairs that have a non-blank email, with the trimmed address as `recipient`."""
        return (
            self.pairs("email")
            .selectExpr(*SUBSCRIPTION_KEY, "trim(email) AS recipient")
            .filter("recipient != ''")
        )

    def followed_locations(self) -> DataFrame:
        """Return the distinct `location_id` values that have an active pair."""
        return self.pairs().select("location_id").distinct()

    def subscriber_counts(self) -> DataFrame:
        """Count active `subscribers` per location, omitting locations with none."""
        return self.pairs().groupBy("location_id").agg(count("*").alias("subscribers"))

    def fan_out(
        self,
        location_rows: DataFrame,
        pairs: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join `location_rows` to `pairs` (default: all active pairs) using a salted join on location.

        Adaptive query execution sizes tasks by a join's input bytes, but here a small subscription
        row expands into a whole report. The partition count is therefore fixed, the subscribers of
        a skewed location are salted into shards, and only that location's rows are replicated to
        each shard. All output rows for a pair end up in the same partition.
        """
        pairs = self.pairs() if pairs is None else pairs
        output_columns = [*pairs.columns, *location_rows.drop("location_id").columns]
        num_partitions = get_task_count(pairs.sparkSession, small=False)
        skewed_locations = broadcast(self._popular_locations())
        num_shards = least(
            coalesce("shards", lit(1)), lit(MAX_SHARDS_PER_TASK * num_partitions)
        )
        pairs = pairs.join(skewed_locations, "location_id", "left").select(
            *pairs.columns, pmod(xxhash64("user_id"), num_shards).alias("shard")
        )
        location_rows = location_rows.join(
            skewed_locations, "location_id", "left"
        ).select(
            *location_rows.columns,
            explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        )
        return _join_shards(pairs, location_rows, num_partitions, how).select(
            output_columns
        )

    def fan_out_flood(self, location_rows: DataFrame) -> DataFrame:
        """Join like `fan_out`, but salt `location_rows` instead, for locations with very high row counts."""
        num_partitions = get_task_count(location_rows.sparkSession, small=False)
        salted = location_rows.withColumn(
            "shard", pmod(xxhash64(*location_rows.columns), lit(num_partitions))
        )
        pairs = self.fan_out(
            salted.selectExpr("location_id", "shard AS wanted").distinct()
        )
        joined = _join_shards(
            pairs.withColumnRenamed("wanted", "shard"), salted, num_partitions, "inner"
        )
        return joined.select(
            *SUBSCRIPTION_KEY, *location_rows.drop("location_id").columns
        )

    def _known(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.locations, "location_id").join(self.users, "user_id")

    def _popular_locations(self) -> DataFrame:
        return (
            self.subscriptions.filter(IS_ACTIVE)
            .groupBy("location_id")
            .agg(ceil(count("*") / self.subscribers_per_shard).alias("shards"))
            .filter("shards > 1")
            .orderBy(desc("shards"), "location_id")
            .limit(MAX_SHARDED_LOCATIONS)
        )


def _join_shards(
    pairs: DataFrame, df: DataFrame, num_partitions: int, how: str
) -> DataFrame:
    keys = ["location_id", "shard"]
    return pairs.repartition(num_partitions, *keys).join(
        df.repartition(num_partitions, *keys).hint("merge"), keys, how
    )
