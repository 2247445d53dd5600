"""Daily channel totals, updated incrementally as restated rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill.operators.properties import select_properties
from channelmill.operators.restatements import (
    REPORT_ROW_KEY,
    is_readable,
    get_latest_versions,
    report_day,
)
from channelmill.operators.total_changes import (
    VERSION_ORDER,
    TOTALS_SCHEMA,
    add_up,
    compute_total_deltas,
)
from channelmill.sources.batches import DailyStateTable
from channelmill.sources.schemas import REPORT_UPDATES
from channelmill.streaming.running import ChangeStream


class RestatedTotalsStream(ChangeStream):
    """Maintains totals over the latest version of each row, even if versions arrive out of order.

    Versions are stored by report date in `<path>/versions`. Each batch looks up the rows it
    restates, retracts their previous values and adds the current ones. The result is the sum of
    these deltas per property, day and channel, omitting groups whose totals are all zero.
    """

    schema = TOTALS_SCHEMA
    fold = staticmethod(add_up)

    def start(self, updates: DataFrame, registry: DataFrame) -> StreamingQuery:
        """Start the query on a stream of report updates."""
        valid_updates = select_properties(updates.filter(is_readable()), registry)
        return self._on_each_batch(valid_updates, self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        state_table = DailyStateTable(
            self.spark, f"{self.path}/versions", REPORT_UPDATES
        )
        stored_df = state_table.before(batch_id, updates.select(report_day()))
        updated_keys = updates.select(
            F.struct(*REPORT_ROW_KEY).alias("identity")
        ).distinct()
        previous_df = _get_latest(
            stored_df.join(
                updated_keys,
                F.struct(*REPORT_ROW_KEY) == F.col("identity"),
                "left_semi",
            )
        )
        current_df = _get_latest(previous_df.unionByName(updates))
        signed_df = current_df.withColumn("sign", F.lit(1)).union(
            previous_df.withColumn("sign", F.lit(-1))
        )
        self._result.append(compute_total_deltas(signed_df), batch_id)
        state_table.append(_get_latest(updates), report_day(), batch_id)


def _get_latest(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, *VERSION_ORDER)
