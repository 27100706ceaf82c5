"""Pipelines that correct previously loaded facts without changing the watermark."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_key
from starmill.mart.constraints import validate_and_publish
from starmill.mart.model import INTERNET, Channel
from starmill.mart.store import Mart, Release
from starmill.parallel import run_together
from starmill.plans import extracts
from starmill.plans.facts import fact_rows, with_surrogate_key
from starmill.plans.load import (
    WHOLE_MART,
    LoadOptions,
    load_facts,
    stage_and_merge_dimensions,
)
from starmill.scratch import materialize, scratch_scope
from starmill.sources.tables import Source


class RedatedOrdersError(RuntimeError):
    """Raised when a backfill finds orders already loaded with a date outside its period."""


def apply_revisions(
    source: Source,
    mart: Mart,
    headers: DataFrame,
    run_ts: datetime,
    options: LoadOptions = WHOLE_MART,
) -> Release:
    """Reload orders from corrected ``headers`` (one row per order) and their source lines.

    All existing fact rows for each order are deleted, so a revision can change the order's date
    or channel, or remove it from the fact tables entirely.
    """
    draft = mart.draft()
    batch, _ = stage_and_merge_dimensions(draft, source, headers, run_ts, options)
    load_facts(draft, batch, run_ts, options.channels)
    return validate_and_publish(draft, members_kept=True)


@scratch_scope()
def backfill_period(
    source: Source,
    mart: Mart,
    start: date,
    end: date,
    run_ts: datetime,
    options: LoadOptions = WHOLE_MART,
    move_redated: bool = False,
) -> Release:
    """Overwrite the facts in the date range ``[start, end)`` with current source data.

    Other rows are unchanged, and files with no rows in the period aren't rewritten. An order whose
    date has since moved into the period would therefore be duplicated. In that case nothing is
    published, unless ``move_redated`` allows deleting its rows outside the period.
    """
    date_column = F.col("date_key")
    in_period = (date_column >= date_key(F.lit(start))) & (
        date_column < date_key(F.lit(end))
    )

    draft = mart.draft()
    source = source.reopened().dated(
        datetime.combine(start, time()), datetime.combine(end, time())
    )
    batch, _ = stage_and_merge_dimensions(
        draft, source, extracts.order_headers(source), run_ts, options
    )
    order_keys = batch.orders.rows.select(F.col("order_id").alias("sale_pk"))
    key_range = batch.orders.ids

    def backfill_channel(channel: Channel) -> None:
        fact = channel.fact
        if (
            redated_row := draft.matching(fact, order_keys, key_range)
            .filter(~in_period.eqNullSafe(True))
            .head()
        ):
            if not move_redated:
                raise RedatedOrdersError(
                    f"{fact.name} has order {redated_row.sale_pk} in another period"
                )
            draft.revise(
                fact,
                order_keys,
                lambda df: df.join(order_keys, "sale_pk", "left_anti"),
                key_range,
            )
        draft.replace_where(fact, fact_rows(draft, channel, batch, run_ts), in_period)

    run_together(
        mart.spark,
        {
            channel.name: partial(backfill_channel, channel)
            for channel in options.channels
        },
    )
    return validate_and_publish(draft, members_kept=True)


@scratch_scope()
def repair_buyer_keys(
    mart: Mart, orders: DataFrame, channel: Channel = INTERNET
) -> Release:
    """Fill null buyer keys in the fact table from late-arriving dimension rows.

    Facts don't store the buyer's natural key, so ``orders`` supplies it. All other values,
    including ``sale_sk``, are preserved, and only files containing a repaired row are rewritten.
    """
    draft = mart.draft()
    surrogate_key = channel.buyers.surrogate
    buyers = orders.select(F.col("order_id").alias("sale_pk"), channel.buyer_id)
    unmatched_orders = (
        draft.read(channel.fact)
        .filter(F.isnull(surrogate_key))
        .select("sale_pk")
        .distinct()
    )
    unmatched_buyers = unmatched_orders.join(buyers, "sale_pk")
    resolved_df = with_surrogate_key(
        draft, unmatched_buyers, channel.buyer_id, channel.buyers
    )
    key_lookup = materialize(
        resolved_df.select("sale_pk", F.col(surrogate_key).alias("_link")).dropna()
    )

    def fill_buyer_keys(facts: DataFrame) -> DataFrame:
        joined_df = facts.join(key_lookup, "sale_pk", "left")
        return joined_df.withColumn(
            surrogate_key, F.coalesce(surrogate_key, "_link")
        ).drop("_link")

    draft.revise(channel.fact, key_lookup.select("sale_pk"), fill_buyer_keys)
    return validate_and_publish(draft, members_kept=True)
