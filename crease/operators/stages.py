"""Per-match role statistics with their rolling form.

Three stages, one per role, each keyed by (player, match, day): batting,
bowling and fielding. Measures are aggregated from balls with a map-side
partial aggregate, so a hot player or ground never funnels raw balls into one
task. Rolling sums come from :mod:`crease.operators.rolling`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.ratios import ratio_or_numerator
from crease.operators.rolling import with_rolling_sums

HORIZONS = [30, 90, 300, 1000]
VENUE_HORIZON = 1000
ALL_HORIZONS = ["30D", "90D", "300D", "1000D", "1000D_venue"]

# Batting measure -> rolling stem, in model order.
BATTING_MEASURES = {
    "batter_run_sum": "batter_runs",
    "balls_faced": "balls_faced",
    "dismissals": "dismissals",
    "boundary_count": "boundary_count",
    "six_count": "six_count",
}
# Bowling measure -> rolling stem, in model order.
BOWLING_MEASURES = {
    "total_run_sum": "total_runs",
    "deliveries": "deliveries",
    "wicket_sum": "wicket_sum",
    "maiden_count": "maiden_count",
}
FIELDING_HORIZONS = [300, 1000]


BATTING_RATIO_NAMES = [f"batting_avg_{h}" for h in ALL_HORIZONS] + [f"batting_sr_{h}" for h in ALL_HORIZONS]
BOWLING_RATIO_NAMES = ([f"bowling_avg_{h}" for h in ALL_HORIZONS] + [f"bowling_sr_{h}" for h in ALL_HORIZONS]
                       + [f"bowling_eco_{h}" for h in ALL_HORIZONS])


def rolled_columns(stems: list[str]) -> list[str]:
    return [f"{stem}_{h}" for stem in stems for h in ALL_HORIZONS]


def batting_ratio_columns() -> dict[str, object]:
    out = {}
    for h in ALL_HORIZONS:
        out[f"batting_avg_{h}"] = ratio_or_numerator(F.col(f"batter_runs_{h}"), F.col(f"dismissals_{h}"))
    for h in ALL_HORIZONS:
        out[f"batting_sr_{h}"] = ratio_or_numerator(F.col(f"batter_runs_{h}"), F.col(f"balls_faced_{h}"))
    return out


def bowling_ratio_columns() -> dict[str, object]:
    out = {}
    for h in ALL_HORIZONS:
        out[f"bowling_avg_{h}"] = ratio_or_numerator(F.col(f"total_runs_{h}"), F.col(f"wicket_sum_{h}"))
    for h in ALL_HORIZONS:
        out[f"bowling_sr_{h}"] = ratio_or_numerator(F.col(f"deliveries_{h}"), F.col(f"wicket_sum_{h}"))
    for h in ALL_HORIZONS:
        runs6 = F.col(f"total_runs_{h}") * 6
        out[f"bowling_eco_{h}"] = ratio_or_numerator(runs6, F.col(f"deliveries_{h}"))
    return out


BATTER_KEYS = ["player_id", "batter_name", "match_id", "dt", "venue_name", "is_male"]
BOWLER_KEYS = ["player_id", "bowler_name", "match_id", "dt", "venue_name", "is_male"]
FIELDER_KEYS = ["player_id", "wicket_fielder_name", "match_id", "dt", "is_male"]


MATCH_KEYS = ["player_id", "match_id", "dt", "venue_name", "is_male"]


ROLES = ("bat", "bowl", "field")


def is_male() -> Column:
    return F.when(F.col("gender") == "male", 1).otherwise(0).alias("is_male")


def role_rows(balls: DataFrame, roles: tuple[str, ...] = ROLES, names: bool = True) -> DataFrame:
    """Every role's measures per (player, match, day, ground, gender), from one scan.

    Each ball yields a batting record, a bowling record and, when a fielder is
    named, a fielding record, each filling only its own role's columns. They
    are summed per (player, match, day, ground, gender) with a map-side
    partial aggregate (bowling notes which overs conceded runs, so maidens can
    be counted). The role tables are filters on
    this aggregate's outputs, which the optimizer cannot push below it, so all
    of them share one scan of the deliveries and one shuffle. With ``names``
    off, the player names are neither read nor carried (column pruning cannot
    see through the exploded records, so this is decided here).
    """
    out = F.coalesce(F.col("wicket_player_id") == F.col("batter_id"), F.lit(False)).cast("bigint")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    none_l, none_s = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    c = F.col

    def record(player, over, bat_name, bowl_name, field_name, bat, bowl, field):
        bat_runs, bat_balls, bat_out, four, six = bat
        bowl_runs, bowl_balls, wickets = bowl
        field_rec, fielding = field
        return F.struct(player.alias("player_id"), over.alias("over_number"), bat_name.alias("bat_name"),
                        bowl_name.alias("bowl_name"), field_name.alias("field_name"),
                        bat_runs.cast("bigint").alias("bat_runs"), bat_balls.alias("bat_balls"),
                        bat_out.cast("bigint").alias("bat_out"), four.cast("bigint").alias("bat_four"),
                        six.cast("bigint").alias("bat_six"), bowl_runs.cast("bigint").alias("bowl_runs"),
                        bowl_balls.alias("bowl_balls"), wickets.cast("bigint").alias("bowl_wickets"),
                        field_rec.alias("field_records"), fielding.cast("bigint").alias("fielding"))

    no_bat = (zero, zero, zero, zero, zero)
    no_bowl = (zero, zero, zero)
    no_field = (zero, zero)
    def name(col: str):
        return c(col) if names else none_s

    by_role = {
        "bat": record(c("batter_id"), none_l, name("batter_name"), none_s, none_s,
                      (c("batter_runs"), one, out, c("batter_runs").isin(4, 5).cast("bigint"), (c("batter_runs") >= 6).cast("bigint")), no_bowl, no_field),
        "bowl": record(c("bowler_id"), c("over_number"), none_s, name("bowler_name"), none_s,
                       no_bat, (c("total_runs"), one, c("is_wicket")), no_field),
        "field": F.when(c("wicket_fielder_id").isNotNull(),
                        record(c("wicket_fielder_id"), none_l, none_s, none_s, name("wicket_fielder_name"),
                               no_bat, no_bowl, (one, out))),
    }
    # Missing records are dropped after the explode: a filter on the array would keep Spark from compiling what builds it.
    exploded = balls.select("match_id", "dt", "venue_name", is_male(), F.explode(F.array(*[by_role[r] for r in roles])).alias("r")) \
        .where(F.col("r").isNotNull()).select("match_id", "dt", "venue_name", "is_male", "r.*")
    sums = ["bat_runs", "bat_balls", "bat_out", "bat_four", "bat_six", "bowl_runs", "bowl_balls",
            "bowl_wickets", "field_records", "fielding"]
    name_columns = ["bat_name", "bowl_name", "field_name"]
    # Which overs a player bowled, and in which runs were conceded, are bits of two numbers for every 63 overs:
    # so a player has one row in a match, not one for each over. An over without a number is one over.
    over, bowled = F.coalesce("over_number", F.lit(0)), F.col("bowl_balls") > 0
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(over, F.lit(63)).cast("int"))
    balls_by_role = exploded.withColumns({
        "overs": F.when(bowled & F.col("over_number").isNull(), F.lit(None)).otherwise(F.floor(over / 63)),
        "bowled": F.when(bowled & F.col("bowl_runs").isNotNull(), bit), "scored": F.when(bowled & (F.col("bowl_runs") != 0), bit)})
    total = [F.sum(m).alias(m) for m in sums]
    bits = [F.bit_or(m).alias(m) for m in ("bowled", "scored")]
    maidens = F.sum(F.coalesce(F.bit_count(F.col("bowled").bitwiseAND(F.bitwise_not(F.coalesce("scored", F.lit(0))))), F.lit(0))).alias("bowl_maidens")
    if not names:
        # Sums alone are added up before each shuffle, and need no sorting.
        per_match = balls_by_role.groupBy(*MATCH_KEYS, "overs").agg(*total, *bits).groupBy(*MATCH_KEYS).agg(*total, maidens)
        return per_match.select(*MATCH_KEYS, *[none_s.alias(n) for n in name_columns], *sums, "bowl_maidens")
    greatest = [F.max(n).alias(n) for n in name_columns]
    # Summed per name first: Spark sorts all rows for the greatest of texts, but only hashes them for sums.
    # Dealt by match then, the sums per over and per match need no other shuffle.
    spelt = balls_by_role.groupBy(*MATCH_KEYS, "overs", *name_columns).agg(*total, *bits).repartition(*MATCH_KEYS)
    return spelt.groupBy(*MATCH_KEYS, "overs").agg(*greatest, *total, *bits).groupBy(*MATCH_KEYS).agg(*greatest, *total, maidens)


def batter_match(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per (batter, match, day, venue, gender): runs, balls, dismissals, fours and sixes."""
    if roles is None:
        runs = F.col("batter_runs")
        return balls.groupBy(F.col("batter_id").alias("player_id"), "match_id", "dt", "venue_name", is_male()).agg(
            F.max("batter_name").alias("batter_name"), F.sum(runs).alias("batter_run_sum"),
            F.count(F.lit(1)).alias("balls_faced"), F.count_if(F.col("wicket_player_id") == F.col("batter_id")).alias("dismissals"),
            F.count_if((runs >= 4) & (runs < 6)).alias("boundary_count"), F.count_if(runs >= 6).alias("six_count"))
    return roles.where(F.col("bat_balls") > 0).select(
        "player_id", "match_id", "dt", "venue_name", "is_male", F.col("bat_name").alias("batter_name"),
        F.col("bat_runs").alias("batter_run_sum"), F.col("bat_balls").alias("balls_faced"),
        F.col("bat_out").alias("dismissals"), F.col("bat_four").alias("boundary_count"),
        F.col("bat_six").alias("six_count"))


def bowler_match(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per (bowler, match, day, venue, gender): runs conceded, deliveries, wickets, maidens.

    All extras are charged to the bowler and every wicket credited; a maiden
    is an over number (innings merged) in which the bowler conceded nothing.
    """
    if roles is None:
        overs = balls.groupBy(F.col("bowler_id").alias("player_id"), "match_id", "dt", "venue_name", is_male(), "over_number").agg(
            F.max("bowler_name").alias("bowler_name"), F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
            F.sum("is_wicket").alias("wickets"))
        return overs.groupBy(*MATCH_KEYS).agg(
            F.max("bowler_name").alias("bowler_name"), F.sum("runs").alias("total_run_sum"), F.sum("balls").alias("deliveries"),
            F.sum("wickets").alias("wicket_sum"), F.count_if(F.col("runs") == 0).alias("maiden_count"))
    return roles.where(F.col("bowl_balls") > 0).select(
        "player_id", "match_id", "dt", "venue_name", "is_male", F.col("bowl_name").alias("bowler_name"),
        F.col("bowl_runs").alias("total_run_sum"), F.col("bowl_balls").alias("deliveries"),
        F.col("bowl_wickets").alias("wicket_sum"), F.col("bowl_maidens").alias("maiden_count"))


def fielder_match(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Per named fielder and match: dismissals where the striker was out (non-striker run outs add 0)."""
    if roles is None:
        caught = balls.where(F.col("wicket_fielder_id").isNotNull())
        return caught.groupBy(F.col("wicket_fielder_id").alias("player_id"), "match_id", "dt", is_male()).agg(
            F.max("wicket_fielder_name").alias("wicket_fielder_name"),
            F.count_if(F.col("wicket_player_id") == F.col("batter_id")).alias("fielding_wicket_sum"))
    return (roles.where(F.col("field_records") > 0)
            .groupBy("player_id", "match_id", "dt", "is_male")
            .agg(F.max("field_name").alias("wicket_fielder_name"),
                 F.sum("fielding").cast("bigint").alias("fielding_wicket_sum")))


def batter_match_stage(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Batting per match with 30/90/300/1000-day and 1000-day-at-venue sums and ratios."""
    base = batter_match(balls, roles)
    rolled = with_rolling_sums(base, "player_id", BATTING_MEASURES, HORIZONS, VENUE_HORIZON)
    rolled = rolled.withColumns(batting_ratio_columns())
    cols = (BATTER_KEYS + list(BATTING_MEASURES) + rolled_columns(list(BATTING_MEASURES.values()))
            + BATTING_RATIO_NAMES)
    return rolled.select(*cols)


def bowler_match_stage(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Bowling per match with 30/90/300/1000-day and 1000-day-at-venue sums and ratios."""
    base = bowler_match(balls, roles)
    rolled = with_rolling_sums(base, "player_id", BOWLING_MEASURES, HORIZONS, VENUE_HORIZON)
    rolled = rolled.withColumns(bowling_ratio_columns())
    cols = (BOWLER_KEYS + list(BOWLING_MEASURES) + rolled_columns(list(BOWLING_MEASURES.values()))
            + BOWLING_RATIO_NAMES)
    return rolled.select(*cols)


def fielder_match_stage(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Fielding per match with 300- and 1000-day sums."""
    base = fielder_match(balls, roles)
    rolled = with_rolling_sums(base, "player_id", {"fielding_wicket_sum": "fielding_wicket_sum"},
                               FIELDING_HORIZONS)
    return rolled.select(*FIELDER_KEYS, "fielding_wicket_sum", "fielding_wicket_sum_300D",
                         "fielding_wicket_sum_1000D")
