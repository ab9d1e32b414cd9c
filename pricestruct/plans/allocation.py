"""Jobs over strategy equity exports: curves, returns, measures and the
learned allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestruct.functions.shipping import ship_module
from pricestruct.operators import returns as RT
from pricestruct.operators import selector as SL
from pricestruct.session import fresh_run_dir, prepare, read_table, stage_table
from pricestruct.sources import equity_exports as EX


def equity_files(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "equity_files")


def equity_curves(spark: SparkSession, base: str) -> DataFrame:
    """Long equity curves from the usable tester exports."""
    return EX.equity_curves(equity_files(spark, base)).select("portfolio", "strategy", "ts", "equity")


def ingest_equity_exports(spark: SparkSession, base: str) -> DataFrame:
    """All equity curves, written by portfolio."""
    return stage_table(equity_curves(spark, base), fresh_run_dir(spark, "equity-curves"), ["portfolio"])


def audit_equity_exports(spark: SparkSession, base: str) -> DataFrame:
    """One report row per export file."""
    return EX.audit_exports(equity_files(spark, base))


def daily_equity(spark: SparkSession, base: str) -> DataFrame:
    """Each curve resampled to the last value at or before every midnight."""
    return RT.daily_equity(equity_curves(spark, base)).select("portfolio", "strategy", "day", "equity")


def align_equity(spark: SparkSession, base: str) -> DataFrame:
    """All strategies of a portfolio on one carried-forward daily calendar."""
    return RT.align_equity(daily_equity(spark, base))


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily simple returns of the aligned curves."""
    return RT.daily_returns(align_equity(spark, base)).select("portfolio", "strategy", "day", "ret")


def written_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily returns written once, for jobs that read them several times.

    So are the curves and their daily values, each read twice on the way: the exports are parsed once."""
    run = fresh_run_dir(spark, "daily-returns")
    daily = stage_table(RT.daily_equity(stage_table(equity_curves(spark, base), f"{run}/curves")), f"{run}/equity")
    returns = RT.daily_returns(RT.align_equity(daily)).select("portfolio", "strategy", "day", "ret")
    return stage_table(returns, f"{run}/returns")


def return_features(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's return and the ten-day deviation ending yesterday."""
    return RT.return_features(daily_returns(spark, base)).select("portfolio", "strategy", "day", "lag1", "vol10")


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    """Compounded return curve in percent."""
    return RT.cumulative_return(daily_returns(spark, base)).select("portfolio", "strategy", "day", "curve")


def drawdown_curve(spark: SparkSession, base: str) -> DataFrame:
    """Drawdown below the running peak in percentage points."""
    return RT.drawdown(RT.cumulative_return(daily_returns(spark, base))).select(
        "portfolio", "strategy", "day", "curve", "drawdown")


def best_strategy_label(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio day's highest-return strategy."""
    return RT.best_strategy(daily_returns(spark, base))


def time_split(spark: SparkSession, base: str) -> DataFrame:
    """90 training days before the 70% point and the test days after it."""
    return RT.time_split(daily_returns(spark, base))


def performance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Final return, maximum drawdown and win rates per strategy curve."""
    return RT.performance_summary(daily_returns(spark, base))


def risk_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Sharpe, profit factor and recovery factor per strategy curve."""
    r = written_returns(spark, base)
    return RT.risk_ratios(r, RT.performance_summary(r))


def rank_results(spark: SparkSession, base: str, metric: str = "sharpe", k: int = 3) -> DataFrame:
    """Per portfolio, the top ``k`` strategy curves by the chosen metric."""
    r = written_returns(spark, base)
    summ = RT.performance_summary(r)
    rr = RT.risk_ratios(r, summ).join(summ, ["portfolio", "strategy"])
    if metric == "sharpe":
        value = F.col("sharpe")
    elif metric == "return_over_drawdown":
        value = F.when(F.col("max_drawdown") != 0, F.col("final_return") / F.abs("max_drawdown"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    w = Window.partitionBy("portfolio").orderBy(F.desc_nulls_last("metric_value"), F.asc("strategy"))
    return (rr.withColumn("metric_value", value)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("portfolio", "rank", "strategy", "metric_value"))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Z-scored features using each portfolio's training days only."""
    r = written_returns(spark, base)
    return RT.standardize_features(RT.return_features(r), RT.time_split(r)).select(
        "portfolio", "day", "strategy", "role", "z_lag1", "z_vol10")


def _model_inputs(spark: SparkSession, base: str):
    r = written_returns(spark, base)
    return r, RT.return_features(r), RT.best_strategy(r), RT.time_split(r)


def probabilities(spark: SparkSession, base: str, depth: int = 5) -> tuple[DataFrame, DataFrame]:
    r, feats, labels, split = _model_inputs(spark, base)
    return r, SL.selector_probabilities(feats, split, labels, depth)


def selector_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 tree class shares for every test day, one model per portfolio."""
    return probabilities(spark, base)[1]


def stand_in_probabilities(returns: DataFrame, lookback: int = 90) -> DataFrame:
    """Share of the up to ``lookback`` previous days each strategy was the best one."""
    labels = RT.best_strategy(returns).select("portfolio", "day", "label")
    rows = returns.select("portfolio", "strategy", "day").join(labels, ["portfolio", "day"], "left")
    w = Window.partitionBy("portfolio", "strategy").orderBy("day").rowsBetween(-lookback, -1)
    hit = F.when(F.col("label") == F.col("strategy"), 1).otherwise(0)
    return (rows.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_k", F.sum(hit).over(w))
            .where(F.col("_n") > 0)
            .select("portfolio", "day", "strategy", (F.col("_k") / F.col("_n")).alias("p")))


def power_weights(spark: SparkSession, base: str) -> DataFrame:
    """Fourth-power weights over trailing label shares; the heaviest is active."""
    probs = stand_in_probabilities(daily_returns(spark, base))
    return SL.power_weights(probs).select("portfolio", "day", "strategy", "p", "weight", "active")


def confidence_gate(spark: SparkSession, base: str) -> DataFrame:
    """Cash days where the top trailing label share is below 0.40."""
    probs = stand_in_probabilities(daily_returns(spark, base))
    return SL.confidence_gate(SL.power_weights(probs)).select("portfolio", "day", "top_p", "decision")


def blend_returns(spark: SparkSession, base: str, gate: bool = True) -> DataFrame:
    """Daily allocation return from the trailing-share weights."""
    r = written_returns(spark, base)
    return SL.blend_returns(SL.power_weights(stand_in_probabilities(r)), r, gate=gate)


def _selector_summary(spark: SparkSession, base: str, gate: bool) -> DataFrame:
    r, probs = probabilities(spark, base)
    run = fresh_run_dir(spark, "allocation")
    blended = stage_table(SL.blend_returns(SL.power_weights(probs), r, gate=gate), f"{run}/daily", ["portfolio"])
    return stage_table(SL.allocation_summary(blended), f"{run}/summary")


def meta_selector(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end gated allocation: writes each portfolio's daily returns and their summary."""
    return _selector_summary(spark, base, gate=True).select(
        "portfolio", "test_days", "final_return", "max_drawdown", "win_rate_nonzero", "cash_days")


def classic_selector(spark: SparkSession, base: str) -> DataFrame:
    """The allocation without the gate, always invested."""
    return _selector_summary(spark, base, gate=False).select(
        "portfolio", "test_days", "final_return", "max_drawdown", "win_rate_all")


def next_day_allocation(spark: SparkSession, base: str, threshold: float = 0.40) -> DataFrame:
    """Every strategy's weight for the day after the portfolio's last one, learned from its
    latest 90 days; all weights are 0 where no strategy reaches the threshold."""
    r = written_returns(spark, base)
    feats = RT.return_features(SL.with_coming_day(r))
    probs = SL.selector_probabilities(feats, SL.latest_days(r), RT.best_strategy(r))
    cash = F.max("p").over(Window.partitionBy("portfolio")) < threshold
    return SL.power_weights(probs).select("portfolio", "strategy", "day", "p",
                                          F.when(cash, 0.0).otherwise(F.col("weight")).alias("weight"))


def walk_forward_selector(spark: SparkSession, base: str) -> DataFrame:
    """Weekly refits on the trailing 90 days; drawdown alerts beyond 5 points."""
    r, feats, labels, _ = _model_inputs(spark, base)
    # written, since the refit days are read from them as well
    probs = stage_table(SL.walk_forward_probabilities(feats, labels), fresh_run_dir(spark, "walk-forward"))
    refit = probs.select("portfolio", "day", "refit_day").distinct()
    blended = SL.blend_returns(SL.power_weights(probs.drop("fold", "refit_day")), r, gate=True)
    curve = RT.drawdown(RT.cumulative_return(blended, keys=("portfolio",)), keys=("portfolio",))
    return (curve.join(refit, ["portfolio", "day"])
            .select("portfolio", "day", "refit_day", "ret", "curve", "drawdown",
                    (F.col("drawdown") < -5).alias("alert")))


def selector_parameter_sweep(spark: SparkSession, base: str, powers=(2, 3, 4, 5, 6)) -> DataFrame:
    """Return and drawdown per (training window, depth, power)."""
    r, feats, labels, _ = _model_inputs(spark, base)
    # returns are joined and a model's days brought together before there is a row for each power
    probs = SL.with_returns(SL.sweep_probabilities(feats, labels), r).repartition("portfolio", "window", "depth")
    probs = probs.withColumn("power", F.explode(F.array(*[F.lit(p) for p in powers])))
    keys = ("portfolio", "window", "depth", "power", "day")
    pw = F.pow(F.col("p"), F.col("power").cast("double"))
    w = Window.partitionBy(*keys)
    weighted = (probs.withColumn("weight", pw / (F.sum(pw).over(w) + 1e-9))
                .withColumn("active", F.min_by("strategy", F.struct(-F.col("weight"), F.col("strategy"))).over(w)))
    blended = SL.blend_returns(weighted, None, gate=True, keys=keys)
    summ = SL.allocation_summary(blended, keys=("portfolio", "window", "depth", "power"))
    return summ.select("portfolio", F.col("window").cast("int"), F.col("depth").cast("int"),
                       F.col("power").cast("int"), "final_return", "max_drawdown")


def _compare_models(returns: DataFrame, probs: DataFrame, keys: list[str]) -> DataFrame:
    """Return, drawdown (positive points) and Sharpe ratio of the gated allocation for each of ``keys``."""
    daily = stage_table(SL.blend_returns(SL.power_weights(probs, keys=[*keys, "day"]), returns, keys=[*keys, "day"]),
                        fresh_run_dir(returns.sparkSession, "compared-models"))
    summary = RT.performance_summary(daily, keys=keys)
    return (summary.join(RT.risk_ratios(daily, summary, keys=keys), keys)
            .select(*keys, "final_return", F.abs("max_drawdown").alias("max_drawdown"), "sharpe"))


def model_tournament(spark: SparkSession, base: str) -> DataFrame:
    """The same allocation by five families of models, to see which one earns its keep."""
    r, feats, labels, split = _model_inputs(spark, base)
    return _compare_models(r, SL.family_probabilities(feats, split, labels), ["portfolio", "model"])


def boosted_selector_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The allocation by boosted trees for each depth, number of trees and learning rate."""
    r, feats, labels, split = _model_inputs(spark, base)
    return _compare_models(r, SL.boosted_probabilities(feats, split, labels),
                           ["portfolio", "max_depth", "n_estimators", "learning_rate"])


def allocation_report(spark: SparkSession, base: str) -> DataFrame:
    """Does the allocation beat its own strategies?  Each selector and each single strategy over the same test days."""
    r, probs = probabilities(spark, base)
    weights = stage_table(SL.power_weights(probs), fresh_run_dir(spark, "weights"))
    days = (RT.time_split(r).where("role = 'test'").select("portfolio", "day")
            .join(weights.select("portfolio").distinct(), "portfolio", "left_semi"))
    selectors = {"meta": SL.blend_returns(weights, r, gate=True), "classic": SL.blend_returns(weights, r, gate=False),
                 "momentum": follow_momentum(r)}
    curves = r.select("portfolio", F.lit("strategy").alias("kind"), F.col("strategy").alias("name"), "day", "ret")
    for name, daily in selectors.items():
        curves = curves.unionByName(daily.select("portfolio", F.lit("selector").alias("kind"), F.lit(name).alias("name"),
                                                 "day", "ret"))
    return RT.compare_curves(stage_table(curves, fresh_run_dir(spark, "compared-curves")), days)


def momentum_selector(spark: SparkSession, base: str, lookback: int = 45, ema_span: int = 20) -> DataFrame:
    """Follow the strategy with the best smoothed trailing return as of yesterday."""
    return follow_momentum(daily_returns(spark, base), lookback, ema_span)


def follow_momentum(r: DataFrame, lookback: int = 45, ema_span: int = 20) -> DataFrame:
    """Each day's choice, the strategy with the best smoothed ``lookback``-day return until the day before."""
    import pandas as pd
    from pyspark.sql import types as T
    ship_module(__name__)
    w = Window.partitionBy("portfolio", "strategy").orderBy("day")
    win = w.rowsBetween(-(lookback - 1), 0)
    trailing = F.when(F.count(F.lit(1)).over(win) == lookback,
                      F.product(1 + F.col("ret")).over(win) - 1)
    rr = r.withColumn("R", trailing)
    alpha = 2.0 / (ema_span + 1)

    def ema(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        pdf["score"] = pdf["R"].ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        pdf.loc[pdf["R"].isna() & pdf["score"].isna(), "score"] = None
        return pdf[["portfolio", "strategy", "day", "ret", "score"]]

    schema = T.StructType([T.StructField("portfolio", T.StringType()), T.StructField("strategy", T.StringType()),
                           T.StructField("day", T.DateType()), T.StructField("ret", T.DoubleType()),
                           T.StructField("score", T.DoubleType())])
    scored = rr.select("portfolio", "strategy", "day", "ret", "R").groupBy("portfolio", "strategy") \
        .applyInPandas(ema, schema)
    prev = scored.withColumn("prev_score", F.lag("score").over(w))
    pick = (prev.where(F.col("prev_score").isNotNull()).groupBy("portfolio", "day")
            .agg(F.min_by("strategy", F.struct(-F.col("prev_score"), F.col("strategy"))).alias("choice")))
    days = r.select("portfolio", "day", "strategy", "ret")
    out = (r.select("portfolio", "day").distinct().join(pick, ["portfolio", "day"], "left")
           .join(days.withColumnRenamed("strategy", "choice"), ["portfolio", "day", "choice"], "left"))
    return out.select("portfolio", "day", F.coalesce("choice", F.lit("CASH")).alias("choice"),
                      F.coalesce("ret", F.lit(0.0)).alias("ret"))
