"""Form over the days before a requested date: a range join done as a bucketed equi-join.

A request (player, day d, N days, optional ground) covers history days with
d - N < dt < d. History is first summed per (player, ground, day). Days are
cut into fixed blocks of ``block_days``; each request is expanded to the
blocks its interval touches and joined to history on (player, block), then
filtered to the exact interval. A request therefore meets at most
``N + 2 * block_days`` days of its own player's history, never the player's
whole history or other requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def _day(c: Column) -> Column:
    return F.unix_date(c)


def _expand_requests(requests: DataFrame, block_days: int) -> DataFrame:
    lo = _day(F.col("dt")) - F.col("lookback_days") + 1
    hi = _day(F.col("dt")) - 1
    blocks = F.when(lo <= hi, F.sequence(F.floor(lo / block_days), F.floor(hi / block_days))) \
        .otherwise(F.array().cast("array<bigint>"))
    return requests.select("request_id", F.col("player_id").alias("_player"), lo.alias("_lo"), hi.alias("_hi"),
                           F.col("venue_name").alias("_venue"), F.explode(blocks).alias("_block"),
                           *[c for c in requests.columns if c.startswith("_opp")])


def history_in_range(requests: DataFrame, history: DataFrame, measures: list[str],
                     extra_keys: list[tuple[str, str]] = (), block_days: int = BLOCK_DAYS) -> DataFrame:
    """Sums of ``measures`` over each request's interval; requests without history get NULLs.

    ``history`` has ``player_id``, ``venue_name``, ``dt`` and the measures.
    ``extra_keys`` pairs a request column with a history column that must also
    be equal (the opponent, for head-to-head form).
    """
    hist = history.withColumn("_block", F.floor(_day(F.col("dt")) / block_days)).withColumn("_d", _day(F.col("dt")))
    req = _expand_requests(requests, block_days)
    cond = (req["_player"] == hist["player_id"]) & (req["_block"] == hist["_block"])
    for rc, hc in extra_keys:
        cond = cond & (req[rc] == hist[hc])
    cond = cond & hist["_d"].between(req["_lo"], req["_hi"]) & (req["_venue"].isNull()
                                                                | (req["_venue"] == hist["venue_name"]))
    sums = (req.join(hist, cond, "inner")
            .groupBy("request_id").agg(*[F.sum(hist[m]).cast("bigint").alias(m) for m in measures]))
    return requests.select("request_id").distinct().join(sums, "request_id", "left")


def batting_lookback(requests: DataFrame, batter_stage: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Runs, balls, dismissals, strike rate (x 100) and smoothed average (runs / (outs + 1))."""
    hist = (batter_stage.groupBy("player_id", "venue_name", "dt")
            .agg(F.sum("batter_run_sum").alias("runs"), F.sum("balls_faced").alias("balls"),
                 F.sum("dismissals").alias("dismissals")))
    s = history_in_range(requests, hist, ["runs", "balls", "dismissals"], block_days=block_days)
    return _batting_ratios(s)


def _batting_ratios(s: DataFrame) -> DataFrame:
    return s.select("request_id", "runs", "balls", "dismissals",
                    F.try_divide(F.col("runs") * 100, F.col("balls").cast("double")).alias("strike_rate"),
                    F.try_divide(F.col("runs").cast("double"), F.col("dismissals") + 1).alias("average"))


def _bowling_ratios(s: DataFrame) -> DataFrame:
    return s.select("request_id", "runs", "deliveries", "wickets",
                    F.try_divide(F.col("deliveries").cast("double"), F.col("wickets") + 1).alias("strike_rate"),
                    F.try_divide(F.col("runs").cast("double"), F.col("wickets") + 1).alias("average"),
                    F.try_divide(F.col("runs") * 6, F.col("deliveries").cast("double")).alias("economy"))


def bowling_lookback(requests: DataFrame, bowler_stage: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Runs, deliveries, wickets, smoothed strike rate and average, and economy."""
    hist = (bowler_stage.groupBy("player_id", "venue_name", "dt")
            .agg(F.sum("total_run_sum").alias("runs"), F.sum("deliveries").alias("deliveries"),
                 F.sum("wicket_sum").alias("wickets")))
    return _bowling_ratios(history_in_range(requests, hist, ["runs", "deliveries", "wickets"],
                                            block_days=block_days))


def fielding_lookback(requests: DataFrame, fielder_rows: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Fielding dismissals; ``fielder_rows`` carry the match's ground in ``venue_name``."""
    hist = (fielder_rows.groupBy("player_id", "venue_name", "dt")
            .agg(F.sum("fielding_wicket_sum").alias("fielding_dismissals")))
    return history_in_range(requests, hist, ["fielding_dismissals"], block_days=block_days)


def _opponent_requests(requests: DataFrame) -> DataFrame:
    return (requests.where(F.col("opponent_ids").isNotNull())
            .select("request_id", "player_id", "dt", "lookback_days", "venue_name", "opponent_ids"))


def opponent_batting_lookback(requests: DataFrame, balls: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """A batter's form against a set of bowlers before each requested day."""
    reqs = _opponent_requests(requests)
    pairs = reqs.select("*", F.explode_outer(F.array_distinct("opponent_ids")).alias("_opp")).drop("opponent_ids")
    hist = (balls.groupBy(F.col("batter_id").alias("player_id"), "bowler_id", "venue_name", "dt")
            .agg(F.sum("batter_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
                 F.count_if(F.col("wicket_player_id") == F.col("batter_id")).alias("dismissals")))
    s = history_in_range(pairs, hist, ["runs", "balls", "dismissals"], [("_opp", "bowler_id")], block_days)
    return _batting_ratios(s)


def opponent_bowling_lookback(requests: DataFrame, balls: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """A bowler's form against a set of batters before each requested day."""
    reqs = _opponent_requests(requests)
    pairs = reqs.select("*", F.explode_outer(F.array_distinct("opponent_ids")).alias("_opp")).drop("opponent_ids")
    hist = (balls.groupBy(F.col("bowler_id").alias("player_id"), "batter_id", "venue_name", "dt")
            .agg(F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("deliveries"),
                 F.sum("is_wicket").alias("wickets")))
    s = history_in_range(pairs, hist, ["runs", "deliveries", "wickets"], [("_opp", "batter_id")], block_days)
    return _bowling_ratios(s)


def match_opponents(balls: DataFrame) -> DataFrame:
    """For each match and team: opposing bowlers who bowled to it and batters who batted against it."""
    bowlers = balls.select("match_id", "dt", F.col("batter_team").alias("team"), F.lit("bowler").alias("role"),
                           F.col("bowler_id").alias("opponent_id"))
    batters = balls.select("match_id", "dt", F.col("bowler_team").alias("team"), F.lit("batter").alias("role"),
                           F.col("batter_id").alias("opponent_id"))
    return bowlers.unionByName(batters).distinct()


MATCH_REQUEST = ["player_id", "match_id", "dt"]


def batting_scorecard(requests: DataFrame, batter_rows: DataFrame) -> DataFrame:
    """One batter's line in one match per requested (player, match, day); absent players give no row."""
    return (batter_rows.join(requests.select(*MATCH_REQUEST).distinct(), MATCH_REQUEST, "left_semi")
            .select(*MATCH_REQUEST, F.col("batter_run_sum").alias("runs"), F.col("balls_faced").alias("balls"),
                    "dismissals", F.col("boundary_count").alias("boundaries_count"),
                    F.col("six_count").alias("sixes_count")))


def bowling_scorecard(requests: DataFrame, bowler_rows: DataFrame) -> DataFrame:
    """One bowler's line in one match per requested (player, match, day); absent players give no row."""
    return (bowler_rows.join(requests.select(*MATCH_REQUEST).distinct(), MATCH_REQUEST, "left_semi")
            .select(*MATCH_REQUEST, F.col("total_run_sum").alias("runs"), F.col("deliveries").alias("balls"),
                    F.col("wicket_sum").alias("wickets"), F.col("maiden_count").alias("maidens")))


def fielding_scorecard(requests: DataFrame, fielder_rows: DataFrame) -> DataFrame:
    """Fielding dismissals per requested (player, match, day); NULL when the player took none."""
    sums = (fielder_rows.groupBy(*MATCH_REQUEST)
            .agg(F.sum("fielding_wicket_sum").alias("fielding_dismissals")))
    return requests.select(*MATCH_REQUEST).distinct().join(sums, MATCH_REQUEST, "left")
