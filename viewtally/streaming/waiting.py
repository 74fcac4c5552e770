"""Views that arrived before their campaign was published, kept until it appears.

The waiting views and the campaign messages of a key meet in the state of a
streaming query, so views wait without limit and across restarts.  A key that
brings very many early views is spread over several states; each of them gets
all messages of the key, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: States that the early views of a key are spread over; fixed by the first start of a checkpoint.
SPREAD = 8
#: Waiting views that are released at a time.
RELEASED_ROWS = 10_000

MESSAGE = "part_id int, seq long, record_us long, deletes boolean, network_id int"
VIEW = "part_id int, seq long, record_us long, view_id string, start_us long, end_us long, banner_id long, campaign_id int"
FOUND = f"msg_key string, {VIEW}, network_id int, published_us long, early boolean"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class CampaignWait(StatefulProcessor):
    """Holds a key's views until its first campaign, then gives them that campaign's network."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getListState("messages", MESSAGE)
        self.views = handle.getListState("views", VIEW)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = list(self.messages.get())
        known = not all(deletes for _, _, _, deletes, _ in before)
        messages, views = list(before), []
        for part in rows:
            is_view = part["is_view"].to_numpy(bool)
            messages += _records(part[~is_view], MESSAGE)
            views.append(part.loc[is_view, _names(VIEW)])
        if len(messages) > len(before):
            self.messages.put(messages)
        if all(deletes for _, _, _, deletes, _ in messages):
            for part in views:
                if len(part):
                    self.views.appendList(_records(part, VIEW))
            return
        changes = pd.DataFrame(messages, columns=_names(MESSAGE))
        if not known and self.views.exists():
            held = iter(self.views.get())
            while some := list(islice(held, RELEASED_ROWS)):
                yield settled(key[0], pd.DataFrame(some, columns=_names(VIEW)), changes)
            self.views.clear()
        for part in views:
            if len(part):
                yield settled(key[0], part, changes)


def _records(rows: pd.DataFrame, schema: str) -> list[tuple]:
    """Rows as the plain values that a state takes."""
    whole = [name for name, kind in (field.split() for field in schema.split(", ")) if kind in ("int", "long")]
    return list(rows[_names(schema)].astype(dict.fromkeys(whole, np.int64)).astype(object).itertuples(index=False, name=None))


def settled(msg_key: str, views: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
    """Views of one key with their network, now that it has a campaign.

    Early ones take that of the first campaign message by offset.  If a message
    recorded before a view has turned up only now, the view gets the campaign
    as of its record time or, if that was deleted, goes.
    """
    first = messages[~messages["deletes"].astype(bool)].sort_values(["seq", "part_id"]).iloc[0]
    by_time = messages.sort_values(["record_us", "seq", "part_id"], ignore_index=True)
    offsets = list(zip(by_time["seq"], by_time["part_id"]))
    latest = [0]
    for n in range(1, len(offsets)):
        latest.append(n if offsets[n] > offsets[latest[-1]] else latest[-1])
    at = np.searchsorted(by_time["record_us"].to_numpy(np.int64), views["record_us"].to_numpy(np.int64), "right") - 1
    early = at < 0
    then = by_time.iloc[np.array(latest)[np.maximum(at, 0)]]
    found = views[_names(VIEW)].assign(
        msg_key=msg_key, network_id=np.where(early, first["network_id"], then["network_id"]).astype(np.int64),
        published_us=np.where(early, first["record_us"], then["record_us"]).astype(np.int64), early=early)
    return found.loc[early | ~then["deletes"].to_numpy(bool), _names(FOUND)]


def recovered_views(early_views: DataFrame, campaign_changes: DataFrame, spread: int = SPREAD) -> DataFrame:
    """A stream of the early views whose campaign has appeared, from streams of early views and of classified campaign messages.

    Beside the enriched columns: ``published_ts``, the record time of the
    campaign message, and ``early``, false for a view whose campaign had been
    recorded in time but arrived after it.  Each view comes once.  Messages of a
    key are expected in the order of their offsets; which of the two streams is
    ahead makes no difference.
    """
    views = early_views.select(
        "msg_key", F.lit(True).alias("is_view"), "part_id", "seq", F.unix_micros("record_ts").alias("record_us"), "view_id",
        F.unix_micros("start_ts").alias("start_us"), F.unix_micros("end_ts").alias("end_us"), "banner_id", "campaign_id",
        F.lit(False).alias("deletes"), F.lit(0).alias("network_id"), F.array(F.pmod(F.hash("part_id", "seq"), F.lit(spread))).alias("states"))
    messages = campaign_changes.where("kind in ('value', 'tombstone')").select(
        "msg_key", F.lit(False).alias("is_view"), "part_id", "seq", F.unix_micros("record_ts").alias("record_us"), F.lit("").alias("view_id"),
        *(F.lit(0).cast(kind).alias(name) for name, kind in (("start_us", "long"), ("end_us", "long"), ("banner_id", "long"), ("campaign_id", "int"))),
        (F.col("kind") == "tombstone").alias("deletes"), F.coalesce("network_id", F.lit(0)).alias("network_id"),
        F.sequence(F.lit(0), F.lit(spread - 1)).alias("states"))
    both = views.union(messages).dropDuplicates(["is_view", "part_id", "seq"]).withColumn("state", F.explode("states")).drop("states")
    found = both.groupBy("msg_key", "state").transformWithStateInPandas(CampaignWait(), outputStructType=FOUND, outputMode="Append", timeMode="None")
    times = {"record_ts": "record_us", "start_ts": "start_us", "end_ts": "end_us", "published_ts": "published_us"}
    return found.withColumns({name: F.timestamp_micros(column) for name, column in times.items()}).drop(*times.values())
