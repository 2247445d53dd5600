"""The report as a star schema: a narrow fact table, and dimensions with stable surrogate keys.

A dimension member's surrogate key is a hash of its natural key, so facts get their keys without a
join or a shuffle. On a hash collision, the new member is rehashed with the next attempt number
until an unused key is found. Only those rare members need a lookup.

`facts`, `sources` and `campaigns` are plain tables partitioned by load. A load writes its facts
last, and is complete once that partition exists.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.operators.facts import REVENUE_TYPE
from channelmill.skew.joins import join_large_lookup
from channelmill.sources import files
from channelmill.sources.outputs import claim
from channelmill.sources.schemas import METRICS
from channelmill.sources.scratch import Stager, workspace
from channelmill.sources.tables import replace_table

_FACTS_SCHEMA = f"""
    row_id bigint, property_id string, report_date date, source_id bigint, campaign_id bigint,
    sessions bigint, transactions bigint, revenue {REVENUE_TYPE}
"""
_FACT_KEY = ("row_id", "property_id", "report_date")


class Dimension(NamedTuple):
    """A dimension table with a surrogate `key` and derived `attributes` per natural key `text`."""

    table: str
    key: str
    text: str
    attributes: tuple[str, ...]
    first_load: str


SOURCES = Dimension(
    "sources", "source_id", "source_medium", ("channel_group",), "source_load"
)
CAMPAIGNS = Dimension("campaigns", "campaign_id", "campaign", (), "campaign_load")


@dataclass(frozen=True)
class DashboardStar:
    """The star schema tables under `path`. `key_of` hashes a natural key and an attempt number."""

    spark: SparkSession
    path: str
    key_of: Callable[[Column, Column], Column] = F.xxhash64

    def load(self, facts: DataFrame, load_no: int) -> None:
        """Append typed facts with a `row_id`, and their new dimension members.

        `load_no` starts at 1. A completed load is skipped, and an interrupted load is safe to
        rerun. The attributes of existing members are never updated.
        """
        claim(self.spark, self.path, "dashboard star")
        if self._is_done(load_no):
            return
        if load_no != 1 and not self._is_done(load_no - 1):
            raise ValueError(f"load {load_no - 1} has not finished at {self.path}")
        with workspace(self.spark) as materialize:
            keyed_facts = facts = materialize(facts, "facts")
            for dimension in (SOURCES, CAMPAIGNS):
                new_members = self._unseen_members(
                    facts, dimension, load_no, materialize
                )
                replace_table(new_members, self._folder(dimension.table, load_no))
                keyed_facts = self._with_key(keyed_facts, dimension, materialize)
            fact_rows = keyed_facts.select(
                *_FACT_KEY, SOURCES.key, CAMPAIGNS.key, *METRICS
            )
            replace_table(fact_rows, self._folder("facts", load_no))

    def facts(self) -> DataFrame:
        """Read the fact table, including `load_no`."""
        return self._read("facts", _FACTS_SCHEMA)

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's members, each with the number of the load that inserted it."""
        string_fields = (
            f"{name} string" for name in (dimension.text, *dimension.attributes)
        )
        stored = self._read(
            dimension.table, f"{dimension.key} bigint, {', '.join(string_fields)}"
        )
        return stored.withColumnRenamed("load_no", dimension.first_load)

    def report(self) -> DataFrame:
        """Return the facts joined to both dimensions."""
        joined, dimension_columns = self.facts(), []
        for dimension in (SOURCES, CAMPAIGNS):
            members = self.members(dimension)
            joined = join_large_lookup(joined, members, [dimension.key])
            dimension_columns += members.columns
        return joined.select(*_FACT_KEY, *dimension_columns, *METRICS)

    def _unseen_members(
        self, facts: DataFrame, dimension: Dimension, load_no: int, materialize: Stager
    ) -> DataFrame:
        """Return the members not stored by an earlier load, each with a unique surrogate key."""
        key = dimension.key
        member_columns = [dimension.text, *dimension.attributes]
        existing = self.members(dimension).filter(F.col(dimension.first_load) < load_no)
        pending = (
            facts.select(member_columns)
            .distinct()
            .join(existing, dimension.text, "left_anti")
        )
        pending = materialize(pending, "waiting")
        used_keys = existing.select(key)
        assigned = []
        for attempt in count():
            candidates = pending.withColumn(key, self._key(dimension, attempt))
            candidates = candidates.join(used_keys, key, "left_anti")
            deduplicated = candidates.groupBy(key).agg(
                F.min(F.struct(member_columns)).alias("member")
            )
            assigned.append(materialize(deduplicated.select(key, "member.*"), "placed"))
            if assigned[-1].count() == pending.count():
                return reduce(DataFrame.union, assigned)
            pending = materialize(
                pending.join(assigned[-1], dimension.text, "left_anti"), "waiting"
            )
            used_keys = used_keys.union(assigned[-1].select(key))

    def _with_key(
        self, facts: DataFrame, dimension: Dimension, materialize: Stager
    ) -> DataFrame:
        default_key = self._key(dimension, attempt=0)
        rehashed_members = self.members(dimension).filter(
            F.col(dimension.key) != default_key
        )
        rehashed_members = materialize(
            rehashed_members.select(dimension.text, dimension.key), "moved"
        )
        joined = join_large_lookup(facts, rehashed_members, [dimension.text], "left")
        return joined.withColumn(dimension.key, F.coalesce(dimension.key, default_key))

    def _key(self, dimension: Dimension, attempt: int) -> Column:
        return self.key_of(F.col(dimension.text), F.lit(attempt))

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.path}/{table}"] * files.exists(
            self.spark, f"{self.path}/{table}"
        )
        return self.spark.read.schema(f"{schema}, load_no int").parquet(*paths)

    def _is_done(self, load_no: int) -> bool:
        return files.exists(self.spark, self._folder("facts", load_no))

    def _folder(self, table: str, load_no: int) -> str:
        return f"{self.path}/{table}/load_no={load_no}"
