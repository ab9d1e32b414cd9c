"""The market stream: quotes (plus level files and logged setups) in, closed
bars, level snapshots, signals, channel alerts, outcomes and rotation out.

One ``foreachBatch`` handles every micro-batch:

1. count the batch's clean ticks by the lateness rule, drop redelivered seqs;
2. advance the final marks (see :meth:`MarketStream.marks`) and close the hours before them;
3. write what these hours add to each output, going on from the state that the batch before
   left: ticks of open hours, recent bars, level files in force, the last price inside a
   channel, setups without an outcome, and each symbol's rotation.

A batch reads no closed hour again, but for setups that were logged after theirs had closed.

Rows that depend on level files or setups too wait until those have come as
far as the ticks.

When the stream is drained and closed, :meth:`MarketStream.close` emits
what the last mark still held back.  Reading an output table returns the
batch job's rows over the counted ticks, each exactly once, also after a
restart from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestruct.functions.exprs import day_start, one_day
from pricestruct.operators import bars as B
from pricestruct.operators import levels as LV
from pricestruct.operators import outcomes as O
from pricestruct.operators import rotation as R
from pricestruct.operators import signals as S
from pricestruct.operators.attach import attach_levels
from pricestruct.operators.channels import in_channels, midline_crossings
from pricestruct.session import fresh_run_dir
from pricestruct.sources.level_files import packed_level_files
from pricestruct.sources.quotes import QUOTES_SCHEMA
from pricestruct.streaming.engine import (BatchStore, STATE_SCHEMA, late_flags, run_available, seen_before,
                                          table_stream)

TICK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("recv_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()), T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()), T.StructField("volume", T.LongType()),
])
FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("saved_ts", T.TimestampType()), T.StructField("body", T.StringType()),
])
SETUP_SCHEMA = T.StructType([
    T.StructField("setup_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("strategy", T.StringType()), T.StructField("signal_ts", T.TimestampType()),
    T.StructField("logged_ts", T.TimestampType()), T.StructField("side", T.IntegerType()),
    T.StructField("entry_type", T.StringType()), T.StructField("entry", T.DoubleType()),
    T.StructField("target", T.DoubleType()), T.StructField("stop", T.DoubleType()),
])
BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
])
PACKED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("saved_ts", T.TimestampType()),
    T.StructField("levels", T.ArrayType(T.StructType([T.StructField("ord", T.IntegerType()),
                                                      T.StructField("price", T.DoubleType())]))),
])
# a setup without an outcome yet; the clock of a pending entry starts at its fill
OPEN_SCHEMA = T.StructType([*SETUP_SCHEMA.fields, T.StructField("start_ts", T.TimestampType()),
                            T.StructField("start_seq", T.LongType())])
LOGGED_SCHEMA = T.StructType([SETUP_SCHEMA["setup_id"], SETUP_SCHEMA["logged_ts"]])
IN_CHANNEL_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType())])
TRADE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("strategy", T.StringType()),
    T.StructField("setup_id", T.LongType()), T.StructField("signal_ts", T.TimestampType()),
    T.StructField("exit_ts", T.TimestampType()), T.StructField("won", T.BooleanType()),
])
PENDING = ("buy_stop", "sell_stop", "buy_limit", "sell_limit")
HOUR_US = 3600 * 1_000_000
BEGINNING, END = 0, 253402300799 * 1_000_000     # before and after all data, in epoch microseconds


def _ts(micros: int):
    return F.timestamp_micros(F.lit(int(micros)))


class MarketStream:
    """Configurable market stream over the tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str, outputs: set[str], specs: DataFrame,
                 delay_hours: float = 12.0, setup_delay_hours: float = 48.0, lookback: int = 5000, max_files: int | None = None,
                 run_dir: str | None = None):
        self.spark, self.base, self.outputs = spark, base, set(outputs)
        self.specs = specs.select("symbol", "tick_size")
        self.delay_us = int(delay_hours * 3600 * 1_000_000)
        self.setup_delay_us = int(setup_delay_hours * 3600 * 1_000_000)
        self.lookback = lookback
        self.max_files = max_files
        self.dir = run_dir or fresh_run_dir(spark, "market-stream")
        self.store = BatchStore(spark, f"{self.dir}/tables")

    # ----------------------------------------------------------------- sources
    @staticmethod
    def _tagged(df: DataFrame, kind: str) -> DataFrame:
        """One stream schema for all sources: a kind tag plus every field."""
        cols, seen = [F.lit(kind).alias("kind")], set()
        for schema in (TICK_SCHEMA, FILE_SCHEMA, SETUP_SCHEMA):
            for f in schema.fields:
                if f.name in seen:
                    continue
                seen.add(f.name)
                c = F.col(f.name) if f.name in df.columns else F.lit(None)
                cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def source(self) -> DataFrame:
        q = table_stream(self.spark, self.base, "quotes", QUOTES_SCHEMA, self.max_files)
        out = self._tagged(q, "q")
        if self.outputs & {"signals", "midline"}:
            f = table_stream(self.spark, self.base, "level_lists", FILE_SCHEMA, self.max_files)
            out = out.unionByName(self._tagged(f, "f"))
        if self.outputs & {"outcomes", "rotation"}:
            s = table_stream(self.spark, self.base, "setup_log", SETUP_SCHEMA, self.max_files)
            out = out.unionByName(self._tagged(s, "s"))
        return out

    # ------------------------------------------------------------------- batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.store
        batch = batch.persist()
        part = lambda kind, schema: batch.where(F.col("kind") == kind).select(*schema.names)
        seen = seen_before(st, batch_id)
        clean = part("q", TICK_SCHEMA).where(F.col("price").isNotNull() & (F.col("price") > 0))
        flagged = late_flags(clean, seen["tick_us"], self.delay_us / 3.6e9).persist()
        st.write(flagged.where("late").agg(F.count(F.lit(1)).alias("dropped")), "dropped", batch_id)
        payload = F.struct(*[F.col(name) for name in TICK_SCHEMA.names if name != "seq"])
        counted = (flagged.where(~F.col("late")).groupBy("seq")
                   .agg(F.min_by(payload, "recv_ts").alias("t")).select("seq", "t.*"))
        new = batch.agg(F.max(F.when(F.col("price") > 0, F.unix_micros("ts"))), F.max(F.unix_micros("saved_ts")),
                        F.max(F.unix_micros("logged_ts"))).first()
        now = {name: max((v for v in (seen[name], top) if v is not None), default=None)
               for name, top in zip(STATE_SCHEMA.names, new)}
        self.advance(counted, part("f", FILE_SCHEMA), part("s", SETUP_SCHEMA), self.marks(seen), self.marks(now), batch_id)
        st.write(self.spark.createDataFrame([tuple(now.values())], STATE_SCHEMA), "state", batch_id)
        flagged.unpersist()
        batch.unpersist()

    def close(self) -> None:
        """Emit everything still held back once the stream is drained."""
        nothing = [self.spark.createDataFrame([], schema) for schema in (TICK_SCHEMA, FILE_SCHEMA, SETUP_SCHEMA)]
        self.advance(*nothing, self.marks(seen_before(self.store)), dict.fromkeys(("ticks", "levels", "setups"), END), None)

    def marks(self, seen: dict[str, int | None]) -> dict[str, int]:
        """Full hours up to which nothing can change any more: for ticks alone, for
        ticks with level files, and for ticks with setups.

        Ticks and level files come at most the delay after newer ones, setups at most
        their own delay after their signal.  Where a source has brought nothing yet,
        nothing that needs it is final.
        """
        until = lambda top, delay: BEGINNING if top is None else max(BEGINNING, (top - delay) // HOUR_US * HOUR_US)
        ticks = until(seen["tick_us"], self.delay_us)
        return {"ticks": ticks, "levels": min(ticks, until(seen["file_us"], self.delay_us)),
                "setups": min(ticks, until(seen["setup_us"], self.setup_delay_us))}

    def advance(self, ticks: DataFrame, files: DataFrame, setups: DataFrame, since: dict[str, int],
                until: dict[str, int], batch_id: int | None) -> None:
        """Take in a batch and write what becomes final between two sets of marks.

        Only new rows and the state of the batch before are read.  The closing batch has no
        ``batch_id``; it writes no state, so the stream can go on from where it was.
        """
        st, tag = self.store, "final" if batch_id is None else batch_id

        def remember(df: DataFrame, table: str) -> None:
            if batch_id is not None:
                st.write(df, table, batch_id)

        held = st.latest("held_ticks", TICK_SCHEMA, batch_id)
        # a copy of a quote that still counts belongs to an hour that is still held
        ticks = held.unionByName(ticks.select(*TICK_SCHEMA.names).join(held.select("seq"), "seq", "left_anti"))
        remember(ticks.where(F.col("ts") >= _ts(until["ticks"])), "held_ticks")
        if until["ticks"] > since["ticks"]:
            closed = st.write(ticks.where(F.col("ts") < _ts(until["ticks"])), "ticks", until["ticks"], key="until")
        else:
            closed = self.spark.createDataFrame([], TICK_SCHEMA)
        hours = B.ticks_to_bars(closed, "1 hour")
        new_bars = st.write(hours.select(*BAR_SCHEMA.names), "bars", tag)

        if self.outputs & {"snapshots", "signals", "midline"}:
            known = st.latest("recent_bars", BAR_SCHEMA, batch_id)
            bars = B.add_index(known.unionByName(new_bars)).persist()
            waits = F.col("end_ts") > _ts(until["levels"])
            age = F.row_number().over(Window.partitionBy("symbol", waits).orderBy(F.desc("ts")))
            needed = self.lookback if "snapshots" in self.outputs else 1
            remember(bars.withColumn("_age", age).where(waits | (F.col("_age") <= needed)).select(*BAR_SCHEMA.names), "recent_bars")
            if "snapshots" in self.outputs:
                st.write(self._snapshots(bars, known, since["ticks"], until["ticks"]), "snapshots", tag)
            if self.outputs & {"signals", "midline"}:
                self._level_events(files, closed, bars, since, until, batch_id, remember)
            bars.unpersist()
        if self.outputs & {"outcomes", "rotation"}:
            self._outcomes(setups, closed, hours, since, until, batch_id, remember)

    def ticks_between(self, since: int, until: int) -> DataFrame:
        """Ticks of hours closed by earlier batches; only the parts that hold such hours are opened."""
        ends = [n for n in self.store.parts("ticks", key="until") if n < END]
        parts = [end for start, end in zip([BEGINNING, *ends], ends) if end > since and start < until]
        return (self.store.read("ticks", TICK_SCHEMA, parts, key="until")
                .where((F.col("ts") >= _ts(since)) & (F.col("ts") < _ts(until))))

    # ----------------------------------------------------------------- outputs
    def _snapshots(self, bars: DataFrame, known: DataFrame, since: int, until: int) -> DataFrame:
        """Daily levels not written yet; one inside a trading gap comes with the symbol's next bar."""
        gridded = LV.with_grid(bars, self.specs)
        history = LV.grid_level_history(gridded, lookback=self.lookback, calendar=LV.snapshot_calendar(gridded))
        done = known.groupBy("symbol").agg(F.least(day_start(F.max("ts")) + one_day(), _ts(since)).alias("_done"))
        return (history.join(done, "symbol", "left")
                .where((F.col("as_of") <= _ts(until)) & (F.col("_done").isNull() | (F.col("as_of") > F.col("_done"))))
                .drop("_done"))

    def _level_events(self, files: DataFrame, closed: DataFrame, bars: DataFrame, since: dict[str, int],
                      until: dict[str, int], batch_id: int | None, remember) -> None:
        """Signals and midline alerts against the level files in force."""
        st, tag, lo, hi = self.store, "final" if batch_id is None else batch_id, since["levels"], until["levels"]
        files = st.latest("level_files", PACKED_SCHEMA, batch_id).unionByName(packed_level_files(files)).persist()
        waits = F.col("saved_ts") > _ts(hi)
        age = F.row_number().over(Window.partitionBy("symbol", waits).orderBy(F.desc("saved_ts"), F.desc("file_name")))
        remember(files.withColumn("_age", age).where(waits | (F.col("_age") == 1)).drop("_age"), "level_files")
        if "signals" in self.outputs:
            due = (B.bar_context(bars.join(self.specs, "symbol", "left"))
                   .where((F.col("end_ts") > _ts(lo)) & (F.col("end_ts") <= _ts(hi))))
            sig = S.focus_level(attach_levels(due, files), tol=0.5 * F.col("tick_size"))
            sig = S.sandwich_filter(S.classify_signals(sig, ref="close"), gap=0.5 * F.col("tick_size"))
            st.write(S.bracket_targets(sig, gap=2 * F.col("tick_size")).select(
                "symbol", F.col("ts").alias("signal_ts"), "side", "kind", "entry", "target", "stop"), "signals", tag)
        if "midline" in self.outputs:
            before = st.latest("in_channel", IN_CHANNEL_SCHEMA, batch_id)
            due = (self.ticks_between(lo, since["ticks"]).unionByName(closed).where(F.col("ts") < _ts(hi))
                   .select("seq", "symbol", "ts", "price").join(self.specs, "symbol", "left").persist())
            st.write(midline_crossings(due, bars, files, before).select(
                "symbol", "seq", "ts", "price", "prev_price", "upper", "lower", "mid", "direction"), "midline", tag)
            last = (in_channels(due, files).where("_in_px is not null").groupBy("symbol")
                    .agg(F.max_by("price", F.struct("ts", "seq")).alias("price")))
            remember(last.unionByName(before.join(last.select("symbol"), "symbol", "left_anti")), "in_channel")
            due.unpersist()
        files.unpersist()

    def _settle(self, waiting: DataFrame, ticks: DataFrame, hours: DataFrame, until: int) -> tuple[DataFrame, DataFrame]:
        """Follow setups through some more hours: those with an outcome, and those still without."""
        unfilled = F.col("start_ts").isNull()
        touched = O.first_touch(waiting.where(unfilled), ticks, hours)
        filled = touched.where("status = 'filled' and target is not null").select(
            *SETUP_SCHEMA.names, F.col("fill_ts").alias("start_ts"), F.col("fill_seq").alias("start_seq"))
        labelled = O.label_outcomes(waiting.where(~unfilled).unionByName(filled), ticks, hours).persist()
        in_time = F.col("signal_ts") + F.expr("INTERVAL 24 HOURS") > _ts(until)
        rest = (labelled.where("reason = 'open'").select(*OPEN_SCHEMA.names)
                .unionByName(touched.where((F.col("status") == "expired") & in_time).select(*OPEN_SCHEMA.names)))
        return labelled.where("reason <> 'open'"), rest

    def _outcomes(self, setups: DataFrame, closed: DataFrame, hours: DataFrame, since: dict[str, int],
                  until: dict[str, int], batch_id: int | None, remember) -> None:
        st, tag = self.store, "final" if batch_id is None else batch_id
        # a repeated log row has the same logging time, so only the latest are compared
        logged = st.latest("logged_setups", LOGGED_SCHEMA, batch_id)
        new = setups.dropDuplicates(["setup_id"]).join(logged.select("setup_id"), "setup_id", "left_anti")
        logged = logged.unionByName(new.select(*LOGGED_SCHEMA.names))
        remember(logged.where(F.col("logged_ts") >= _ts(until["setups"])), "logged_setups")
        market = (F.col("entry_type") == "market") & F.col("target").isNotNull()
        wanted = market | F.col("entry_type").isin(*PENDING) if "rotation" in self.outputs else market
        new = new.where(wanted).select(
            *SETUP_SCHEMA.names, F.when(market, F.col("signal_ts")).alias("start_ts"),
            F.when(market, F.lit(O.MAX_SEQ)).alias("start_seq")).persist()

        waiting = st.latest("open_setups", OPEN_SCHEMA, batch_id).unionByName(new)
        decided = []
        late = new.where(F.col("signal_ts") < _ts(since["ticks"]))
        first = late.agg(F.min(F.unix_micros("signal_ts"))).first()[0]
        if first is not None:
            # setups logged after their hours had closed: these hours are read once more
            past = self.ticks_between(first // HOUR_US * HOUR_US, since["ticks"]).persist()
            done, rest = self._settle(late, past, B.ticks_to_bars(past, "1 hour"), since["ticks"])
            decided.append(done)
            waiting = waiting.join(late.select("setup_id"), "setup_id", "left_anti").select(*OPEN_SCHEMA.names).unionByName(rest)
        done, rest = self._settle(waiting, closed, hours, until["ticks"])
        decided = reduce(DataFrame.unionByName, [*decided, done])
        remember(rest, "open_setups")
        st.write(decided.where("entry_type = 'market'").select(
            "setup_id", "symbol", "strategy", "reason", "exit_ts", "exit_price", "pnl", "won", "ambiguous", "signal_ts"),
            "outcomes", tag)
        if "rotation" in self.outputs:
            trades = st.latest("resolved_trades", TRADE_SCHEMA, batch_id).unionByName(decided.select(*TRADE_SCHEMA.names))
            due = F.col("exit_ts") < _ts(until["setups"])
            remember(trades.where(~due), "resolved_trades")
            machines = st.latest("rotation_machines", R.MACHINE_SCHEMA, batch_id)
            steps = st.write(R.continue_rotation(machines, trades.where(due)), "rotation_steps", tag)
            remember(steps.where("machine is not null").select("machine.*"), "rotation_machines")
            st.write(steps.where("change is not null").select("change.*"), "rotation", tag)

    # --------------------------------------------------------------------- run
    def run(self) -> "MarketStream":
        run_available(self.source(), self.process, f"{self.dir}/checkpoint")
        self.close()
        return self

    def table(self, name: str) -> DataFrame:
        p = self.store.path(name)
        return self.spark.read.option("basePath", p).parquet(p).drop("batch_id")

    def dropped(self) -> DataFrame:
        """Ticks dropped by the lateness rule, per micro-batch."""
        return self.table("dropped")
