"""Player-match feature rows, leakage-free pre-match features and the feature snapshot.

One specification (measure stems x horizons, plus ratios) drives the rolling
stages, the pre-match windows, the snapshot and the model's input list, so
they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.partitions import tasks_for
from crease.functions.ratios import ratio_or_numerator
from crease.functions.scoring import fantasy_points_of_row
from crease.operators import stages
from crease.operators.points import FIELDING, player_match_measures
from crease.operators.rolling import ROLLED_ROWS_PER_TASK, trailing_sum, with_rolling_sums

HORIZONS = stages.ALL_HORIZONS
BATTING_STEMS = list(stages.BATTING_MEASURES.values())
BOWLING_STEMS = list(stages.BOWLING_MEASURES.values())
# The model's stems, in input order.
MODEL_STEMS = (BATTING_STEMS + ["batting_avg", "batting_sr"] + BOWLING_STEMS
               + ["bowling_avg", "bowling_sr", "bowling_eco"])
MODEL_INPUTS = ["is_male"] + [f"{stem}_{h}" for stem in MODEL_STEMS for h in HORIZONS]

MEASURE_STEMS = {**stages.BATTING_MEASURES, **stages.BOWLING_MEASURES}
KEYS = ["player_id", "match_id", "dt", "venue_name", "is_male"]
NAMES = ["batter_name", "bowler_name", "wicket_fielder_name"]


def _stat_columns() -> tuple[list[str], list[str], list[str]]:
    bat = stages.BATTER_KEYS + list(stages.BATTING_MEASURES) + stages.rolled_columns(BATTING_STEMS) \
        + stages.BATTING_RATIO_NAMES
    bowl = stages.BOWLER_KEYS + list(stages.BOWLING_MEASURES) + stages.rolled_columns(BOWLING_STEMS) \
        + stages.BOWLING_RATIO_NAMES
    field = stages.FIELDER_KEYS + ["fielding_wicket_sum", "fielding_wicket_sum_300D", "fielding_wicket_sum_1000D"]
    drop = set(stages.BATTER_KEYS) | set(stages.BOWLER_KEYS) | set(stages.FIELDER_KEYS)
    return ([c for c in bat if c not in drop], [c for c in bowl if c not in drop],
            [c for c in field if c not in drop])


def player_feature_table(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """One row per (player, match, day) with every role's statistics and the points label.

    The three roles are merged into one narrow row per match first, and all
    windows run over these rows, dealt by player once. Statistics of a role
    that the player did not have in the match are 0. A player who only fielded
    has no ground.
    """
    roles = stages.role_rows(balls) if roles is None else roles
    rows = player_match_measures(balls, roles, names=True).withColumn("fantasy_points", fantasy_points_of_row())
    measures = {**MEASURE_STEMS, "fielding_wicket_sum": "fielding_wicket_sum"}
    rolled = (with_rolling_sums(rows, "player_id", measures, stages.HORIZONS, stages.VENUE_HORIZON, tasks=tasks_for(roles, ROLLED_ROWS_PER_TASK))
              .withColumns({**stages.batting_ratio_columns(), **stages.bowling_ratio_columns()}))
    taken = zip(("balls_faced", "deliveries", "fielding_wicket_sum"), _stat_columns(), strict=True)
    stats = [F.coalesce(F.when(F.col(role).isNotNull(), F.col(c)), F.lit(0)).alias(c) for role, columns in taken for c in columns]
    ground = F.when(F.coalesce("balls_faced", "deliveries").isNotNull(), F.col("venue_name")).alias("venue_name")
    return rolled.select(*[ground if c == "venue_name" else c for c in KEYS], *NAMES, *stats, F.coalesce("fantasy_points", F.lit(0)).alias("fantasy_points"))


def _pre_match_ratios() -> dict[str, Column]:
    out = {}
    for h in HORIZONS:
        out[f"batting_avg_{h}"] = ratio_or_numerator(F.col(f"batter_runs_{h}"), F.col(f"dismissals_{h}"))
        out[f"batting_sr_{h}"] = ratio_or_numerator(F.col(f"batter_runs_{h}"), F.col(f"balls_faced_{h}"))
        out[f"bowling_avg_{h}"] = ratio_or_numerator(F.col(f"total_runs_{h}"), F.col(f"wicket_sum_{h}"))
        out[f"bowling_sr_{h}"] = ratio_or_numerator(F.col(f"deliveries_{h}"), F.col(f"wicket_sum_{h}"))
        out[f"bowling_eco_{h}"] = ratio_or_numerator(F.col(f"total_runs_{h}") * 6, F.col(f"deliveries_{h}"))
    return out


def match_rows(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per (player, match, day): ground and gender of the match, all role measures and points."""
    rows = player_match_measures(balls, roles)
    return rows.withColumn("fantasy_points", fantasy_points_of_row())


def pre_match_features(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Features from matches strictly before each row's day: d - N < dt < d.

    Windows run per (player, gender) over daily sums of all roles, so a row
    never sees its own match, a later one or anything on the same day. Venue
    horizons use the match's own ground. No history gives 0.
    """
    rows = match_rows(balls, roles)
    daily = rows.groupBy("player_id", "is_male", "dt").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURE_STEMS])
    day = F.unix_date(F.col("dt"))
    cols = []
    for n in stages.HORIZONS:
        w = Window.partitionBy("player_id", "is_male").orderBy(day)
        cols += [F.coalesce(trailing_sum(m, w, 1 - n, -1), F.lit(0)).cast("bigint").alias(f"{stem}_{n}D")
                 for m, stem in MEASURE_STEMS.items()]
    rolled = daily.select("player_id", "is_male", "dt", *cols)
    daily_v = rows.groupBy("player_id", "is_male", "venue_name", "dt").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURE_STEMS])
    wv = Window.partitionBy("player_id", "is_male", "venue_name").orderBy(day)
    rolled_v = daily_v.select("player_id", "is_male", "venue_name", "dt", *[
        F.coalesce(trailing_sum(m, wv, 1 - stages.VENUE_HORIZON, -1), F.lit(0)).cast("bigint").alias(f"{stem}_1000D_venue")
        for m, stem in MEASURE_STEMS.items()])
    out = (rows.join(rolled, ["player_id", "is_male", "dt"])
           .join(rolled_v, ["player_id", "is_male", "venue_name", "dt"]))
    out = out.withColumns(_pre_match_ratios())
    return out.select(*KEYS, *[c for c in MODEL_INPUTS if c != "is_male"], "fantasy_points")


SNAPSHOT_HORIZONS = [30, 90, 300, 1000]
SNAPSHOT_EXTRAS = ["batter_runs_30D_venue", "batter_runs_90D_venue", "batter_runs_300D_venue",
                   "fielding_wicket_sum_30D", "fielding_wicket_sum_1000D"]


def snapshot_sums(pairs: DataFrame, history: DataFrame, block_days: int = 64) -> DataFrame:
    """Conditional sums behind the feature snapshot, for (request, player) pairs.

    ``pairs``: request_id, player_id, venue_name, as_of, is_male.
    ``history``: player_id, is_male, venue_name, dt and the measures, one row
    per (player, gender, ground, day). Only history with as_of - 1000 < dt <
    as_of can contribute, so each pair is joined to that span of its own
    player's days through (player, day block) keys.
    """
    longest = max(SNAPSHOT_HORIZONS)
    day = F.unix_date
    lo = day(F.col("as_of")) - longest + 1
    hi = day(F.col("as_of")) - 1
    req = pairs.select("request_id", F.col("player_id").alias("_player"), F.col("is_male").alias("_male"),
                       F.col("venue_name").alias("_venue"), F.col("as_of"), lo.alias("_lo"), hi.alias("_hi"),
                       F.explode(F.sequence(F.floor(lo / block_days), F.floor(hi / block_days))).alias("_block"))
    hist = history.withColumn("_d", day(F.col("dt"))).withColumn("_block", F.floor(F.col("_d") / block_days))
    cond = ((req["_player"] == hist["player_id"]) & (req["_block"] == hist["_block"])
            & (req["_male"] == hist["is_male"]) & hist["_d"].between(req["_lo"], req["_hi"]))
    # A pair becomes up to 17 rows here, which Spark's estimate from the size of the files doesn't know: it must not broadcast them.
    joined = req.hint("merge").join(hist, cond)
    aggs = []
    for n in SNAPSHOT_HORIZONS:
        recent = hist["_d"] > day(req["as_of"]) - n
        for m, stem in MEASURE_STEMS.items():
            aggs.append(F.sum(F.when(recent, hist[m]).otherwise(0)).alias(f"{stem}_{n}D"))
    at_venue = (hist["_d"] > day(req["as_of"]) - longest) & (hist["venue_name"] == req["_venue"])
    for m, stem in MEASURE_STEMS.items():
        aggs.append(F.sum(F.when(at_venue, hist[m]).otherwise(0)).alias(f"{stem}_1000D_venue"))
    # The snapshot's extra sums: batting runs at the ground over shorter spans, and fielding.
    for n in [30, 90, 300]:
        near = (hist["_d"] > day(req["as_of"]) - n) & (hist["venue_name"] == req["_venue"])
        aggs.append(F.sum(F.when(near, hist["batter_run_sum"]).otherwise(0)).alias(f"batter_runs_{n}D_venue"))
    for n in [30, 1000]:
        recent = hist["_d"] > day(req["as_of"]) - n
        aggs.append(F.sum(F.when(recent, hist["fielding_wicket_sum"]).otherwise(0)).alias(
            f"fielding_wicket_sum_{n}D"))
    return joined.groupBy("request_id", F.col("_player").alias("player_id")).agg(*aggs)


def snapshot_history(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per (player, gender, ground, day) sums of the role measures, the snapshot's history."""
    rows = match_rows(balls, roles)
    return rows.groupBy("player_id", "is_male", "venue_name", "dt").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in list(MEASURE_STEMS) + FIELDING])


def appearances(balls: DataFrame) -> DataFrame:
    """Who took part in which match: the batter and bowler of each ball (``plays``) and the fielder of a wicket."""
    people = F.array(*[F.struct(F.col(c).alias("player_id"), F.lit(c != "wicket_fielder_id").alias("plays"))
                       for c in ("batter_id", "bowler_id", "wicket_fielder_id")])
    return (balls.select("match_id", "dt", "venue_name", F.when(F.col("gender") == "male", 1).otherwise(0).alias("is_male"),
                         F.explode(people).alias("who"))
            .where("who.player_id is not null").select("match_id", "dt", "venue_name", "is_male", "who.*"))


def with_history(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """The (request, player) pairs whose player has any history of the request's gender before its day."""
    first = history.groupBy("player_id", "is_male").agg(F.min("dt").alias("_first"))
    # Files of pairs are small for their rows, so Spark would broadcast them however many they are.
    return pairs.hint("merge").join(first, ["player_id", "is_male"]).where(F.col("_first") < F.col("as_of")).drop("_first")


def feature_snapshot(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Model inputs as of each request's day for its players that have any history before it.

    A player with history only older than 1000 days keeps an all-zero row.
    """
    present = with_history(pairs, history)
    sums = snapshot_sums(pairs, history)
    stems = [f"{stem}_{h}" for stem in BATTING_STEMS + BOWLING_STEMS for h in HORIZONS] + SNAPSHOT_EXTRAS
    out = present.join(sums, ["request_id", "player_id"], "left")
    out = out.na.fill(0, subset=stems).withColumns({c: F.col(c).cast("bigint") for c in stems})
    return out.withColumns(_pre_match_ratios())
