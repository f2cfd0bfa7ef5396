"""Scoring requests as they arrive with their client's history, which the stream keeps as keyed state.

The state holds what the history model reads of each panel row.  It is filled once, when a stream
starts from a panel load, and survives restarts with the stream's checkpoint, so that no
micro-batch reads the panel.  Clients share a state in groups, because handing one key to Python takes
far longer than looking up its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from monthwise.plans.history_scoring import MEASURES
from monthwise.runtime import file_status
from monthwise.sources import requests as R
from monthwise.streaming.requests import run_query

STATE_FIELDS = [*[f"prev_{m}" for m in MEASURES], *[f"mean3_{m}" for m in MEASURES], "recency_6", "n_history"]
CURRENT = list(MEASURES)
#: One entry for each row, and for each the values of ``STATE_FIELDS``, one after another.
STATE_SCHEMA = "clients array<bigint>, months array<int>, fields array<double>"
#: Groups of clients.  A checkpoint keeps its groups, so their number can't follow the panel.
GROUPS = 16_384
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ClientHistory(StatefulProcessor):
    """Adds to each request what was known of its client before the scored month."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getListState("history", STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        # a large group comes in several parts
        self.history.appendValue((initialState["client_nr"].tolist(), initialState["yearmonth"].tolist(),
                                  initialState[STATE_FIELDS].to_numpy(float).ravel().tolist()))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parts = list(self.history.get())
        clients, months = [np.concatenate([np.zeros(0, int), *[np.array(part[i], int) for part in parts]]) for i in (0, 1)]
        # the last row stands for no history
        nothing = np.where(np.array(STATE_FIELDS) == "n_history", 0.0, np.nan)
        known = np.vstack([*[np.array(part[2], float).reshape(-1, len(STATE_FIELDS)) for part in parts], nothing])
        order = np.lexsort((months, clients))
        names, starts = np.unique(clients[order], return_index=True)
        places = (np.searchsorted(names, clients[order]) << 32) + months[order]
        for batch in rows:
            asked = batch["client_nr"].to_numpy(int)
            client = np.searchsorted(names, asked)
            at = np.searchsorted(places, (client << 32) + batch["yearmonth"].to_numpy(int), "left") - 1
            found = np.isin(asked, names)
            found[found] = at[found] >= starts[client[found]]
            state = known[np.append(order, -1)[np.where(found, at, -1)]]
            out = batch[["request_id", "client_nr", "yearmonth"]].reset_index(drop=True)
            current = batch[CURRENT].astype(float).reset_index(drop=True)
            yield pd.concat([out, current, pd.DataFrame(state, columns=STATE_FIELDS)], axis=1)

    def close(self) -> None:
        pass


def with_history(requests: DataFrame, states: DataFrame) -> DataFrame:
    """A stream of parsed ``requests`` with the client's history state, first filled from ``states`` of the panel.

    ``states`` is read by the first micro-batch of a new checkpoint alone.
    """
    group = F.pmod(F.xxhash64("client_nr"), F.lit(GROUPS)).alias("_group")
    start = states.select(group, "client_nr", "yearmonth", *[F.col(f"_state.{c}").alias(c) for c in STATE_FIELDS])
    schema = "request_id long, client_nr long, yearmonth int, " + ", ".join(f"`{c}` double" for c in [*CURRENT, *STATE_FIELDS])
    found = requests.select(group, "request_id", "client_nr", "yearmonth", *CURRENT).groupBy("_group").transformWithStateInPandas(
        ClientHistory(), schema, "Append", "None", start.groupBy("_group"))
    # pandas marks missing numbers as NaN
    return found.select("request_id", "client_nr", "yearmonth", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in [*CURRENT, *STATE_FIELDS]])


def start_history_scoring(raw: DataFrame, states: DataFrame, score: Callable[[DataFrame], DataFrame], output: str, quarantine: str,
                          checkpoint: str, load: str, once: bool = True) -> list[StreamingQuery]:
    """Scores every distinct valid request once, and keeps invalid ones with their text.

    ``load`` names the panel load behind ``states``.  A new load starts a state of its own and
    passes over the requests that were scored with earlier ones.  Every micro-batch is written under
    its number, so one that is replayed after a failure replaces its own output.
    """
    spark = raw.sparkSession
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    distinct = raw.dropDuplicates(["request_id"])
    valid = distinct.where(R.first_invalid_column().isNull()).select("request_id", *R.typed_columns())
    scored = with_history(valid.join(earlier_requests(spark, output, load), "request_id", "left_anti"), states)

    def write(batch: DataFrame, batch_id: int) -> None:
        score(batch).write.mode("overwrite").parquet(f"{output}/load={load}/batch_id={batch_id}")

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)  # the store that keyed state of this kind needs; a stream keeps the one it started with
    try:
        first = scored.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{load}").trigger(**trigger).start()
    finally:
        spark.conf.set(PROVIDER, before)
    invalid = R.with_validity(distinct).where(F.col("invalid_column").isNotNull())
    second = (invalid.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
              .outputMode("append").trigger(**trigger).start())
    return [run_query(first, once), run_query(second, once)]


def earlier_requests(spark: SparkSession, output: str, load: str) -> DataFrame:
    """Ids of the requests that were scored with other panel loads."""
    if file_status(spark, output) is None:
        return spark.createDataFrame([], "request_id long")
    return spark.read.parquet(output).where(F.col("load").cast("string") != load).select("request_id")
