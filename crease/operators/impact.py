"""A batter's impact relative to team-mates.

The balls are read once and summed up to a line per player and innings, about a
hundredth of their rows. Everything else works on these lines. Six grains are
computed in one pass with grouping sets. For every batter at once, team-mate
totals are the innings total minus the batter's own, which avoids pairing each
batter with every team-mate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import broadcast_if_small
from crease.functions.ratios import ratio_min_one

KEYS = ["season", "country", "year", "opponent"]
GRAINS = {
    "season_country_opponent": ["season", "country", "opponent"],
    "season_opponent": ["season", "opponent"],
    "season_country": ["season", "country"],
    "year_country_opponent": ["year", "country", "opponent"],
    "year_country": ["year", "country"],
    "year": ["year"],
}
MEASURES = ["runs", "deliveries", "matches", "innings", "dismissals", "average", "strike_rate"]
# Cricket territories of the two regional segments (Wales is not England).
SENA = ["South Africa", "England", "New Zealand", "Australia"]
SUBCONTINENT = ["India", "Pakistan", "Bangladesh", "Sri Lanka"]


def match_countries(deliveries: DataFrame, city_country: DataFrame, venue_country: DataFrame) -> DataFrame:
    """One row per stored (match, day) with its city, ground, country and year."""
    matches = deliveries.groupBy("match_id", "dt").agg(F.max("city").alias("city"),
                                                       F.max("venue_name").alias("venue_name"))
    return (with_country(matches, city_country, venue_country)
            .select("match_id", "dt", "city", "venue_name", "country", F.year("dt").alias("year")))


def with_country(df: DataFrame, city_country: DataFrame, venue_country: DataFrame) -> DataFrame:
    """Adds ``country``: the city's when a city is given (NULL if unlisted), else the ground's.

    Both lookups are fixed-size dimensions, broadcast after a size check, so
    the fact rows are never shuffled for this.
    """
    cities = broadcast_if_small(city_country.select(F.col("city").alias("_c_city"),
                                                    F.col("country").alias("_c_country")))
    grounds = broadcast_if_small(venue_country.select(F.col("venue_name").alias("_v_venue"),
                                                      F.col("country").alias("_v_country")))
    joined = (df.join(cities, df["city"] == cities["_c_city"], "left")
              .join(grounds, F.col("venue_name") == grounds["_v_venue"], "left"))
    country = F.when(F.col("city").isNull(), F.col("_v_country")).otherwise(F.col("_c_country"))
    return joined.withColumn("country", country).drop("_c_city", "_c_country", "_v_venue", "_v_country")


def study_balls(deliveries: DataFrame, city_country: DataFrame, venue_country: DataFrame,
                match_type: str) -> DataFrame:
    """Balls of one format (any case) with country, year and opponent (the bowling team)."""
    balls = deliveries.where(F.lower(F.col("match_type")) == match_type.lower())
    return (with_country(balls, city_country, venue_country)
            .withColumn("year", F.year("dt"))
            .withColumn("opponent", F.col("bowler_team")))


LINE = ["match_id", "innings_number", *KEYS]


def innings_lines(balls: DataFrame) -> DataFrame:
    """Per player and innings: runs and balls faced, and dismissals (``outs``), also those counted as wickets alone.

    A player who was out without facing a ball has a line with no balls.
    """
    def part(player: str, runs: Column, balls: int, outs: int, wickets: Column) -> Column:
        return F.struct(F.col(player).alias("player_id"), runs.alias("runs"), F.lit(balls).alias("balls"), F.lit(outs).alias("outs"), wickets.alias("wickets"))

    none = F.lit(0).cast("bigint")
    parts = F.array(part("batter_id", F.col("batter_runs"), 1, 0, none), part("wicket_player_id", none, 0, 1, F.col("is_wicket")))
    return (balls.select(*LINE, F.inline(parts)).where("player_id is not null").groupBy(*LINE, "player_id")
            .agg(*[F.sum(c).alias(c) for c in ("runs", "balls", "outs")], F.sum(F.when(F.col("wickets") == 1, 1).otherwise(0)).alias("wickets")))


def format_slice(deliveries: DataFrame, player_id: str, match_type: str) -> DataFrame:
    """One player's balls faced (role 'faced') and dismissals (role 'dismissed') in a format."""
    balls = deliveries.where(F.lower(F.col("match_type")) == match_type.lower())
    cols = ["match_id", "dt", "innings_number", "over_number", "ball", "batter_runs", "wicket_kind"]
    faced = balls.where(F.col("batter_id") == player_id).select(F.lit("faced").alias("role"), *cols)
    out = balls.where(F.col("wicket_player_id") == player_id).select(F.lit("dismissed").alias("role"), *cols)
    return faced.unionByName(out)


def grains_of(keys_or_names) -> dict[str, list[str]]:
    """Grain name -> keys, from grain names or from one list of keys."""
    if keys_or_names is None:
        return dict(GRAINS)
    if isinstance(keys_or_names, dict):
        return dict(keys_or_names)
    items = list(keys_or_names)
    if not items:
        return {"total": []}
    if all(k in KEYS for k in items):
        ordered = [k for k in KEYS if k in items]
        return {"_".join(ordered): ordered}
    return {g: GRAINS[g] for g in items}


def _grain_label(grains: dict[str, list[str]]) -> Column:
    """Maps Spark's grouping id back to the grain name (bit set = key not grouped)."""
    expr = None
    for g, keys in grains.items():
        gid = sum(1 << (len(KEYS) - 1 - i) for i, k in enumerate(KEYS) if k not in keys)
        cond = F.col("_gid") == gid
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr


def _grouped(df: DataFrame, grains: dict[str, list[str]], aggs: list[Column]) -> DataFrame:
    sets = list(grains.values())
    out = df.groupingSets(sets, *KEYS).agg(*aggs, F.grouping_id(*KEYS).alias("_gid"))
    return out.withColumn("grain", _grain_label(grains)).drop("_gid")


def _breakdown(lines: DataFrame, dismissals: str, grains: dict[str, list[str]]) -> DataFrame:
    """Batting measures of some lines; ``matches`` and ``innings`` count those with a ball faced."""
    faced = F.col("balls") > 0
    totals = _grouped(lines, grains, [
        F.sum("runs").alias("runs"), F.sum("balls").alias("deliveries"), F.count_distinct(F.when(faced, F.col("match_id"))).alias("matches"),
        F.count_distinct(F.when(faced, F.struct("match_id", "innings_number"))).alias("innings"), F.nullif(F.sum(dismissals), F.lit(0)).alias("dismissals")])
    return totals.where("deliveries > 0").select(
        "grain", *KEYS, "runs", "deliveries", "matches", "innings", "dismissals",
        ratio_min_one(F.col("runs"), F.col("dismissals")).alias("average"),
        (100 * F.col("runs") / F.col("deliveries")).alias("strike_rate"))


def in_player_innings(lines: DataFrame, player_id: str) -> DataFrame:
    """The lines of innings in which the player faced a ball."""
    innings = lines.where((F.col("player_id") == player_id) & (F.col("balls") > 0)).select("match_id", "innings_number").distinct()
    return lines.join(broadcast_if_small(innings), ["match_id", "innings_number"], "left_semi")


def player_breakdown(lines: DataFrame, player_id: str, grains=None, outs_in_player_innings: bool = False) -> DataFrame:
    """The batter's runs, balls, matches, innings, dismissals, average and strike rate per grain."""
    own = in_player_innings(lines, player_id) if outs_in_player_innings else lines
    return _breakdown(own.where(F.col("player_id") == player_id), "outs", grains_of(grains))


def team_breakdown(lines: DataFrame, player_id: str, grains=None) -> DataFrame:
    """The same measures for team-mates, in the innings where the batter faced a ball."""
    return _breakdown(in_player_innings(lines, player_id).where(F.col("player_id") != player_id), "wickets", grains_of(grains))


def _share(measure: str, k: float) -> Column:
    """Player's share of the player-plus-team total, scaled by the team size ``k``."""
    p, t = F.col(f"{measure}_player"), F.col(f"{measure}_team")
    return F.try_divide(p.cast("double"), (p + t) / F.lit(k))


def impact_factors(player: DataFrame, team: DataFrame, k: float = 7.5, how: str = "left") -> DataFrame:
    """Player and team measures side by side (NULL keys match), with the three impact factors."""
    p = player.select("grain", *KEYS, *[F.col(m).alias(f"{m}_player") for m in MEASURES])
    t = team.select(*[F.col(c).alias(f"_t_{c}") for c in ["grain"] + KEYS],
                    *[F.col(m).alias(f"{m}_team") for m in MEASURES])
    on = F.lit(True)
    for c in ["grain"] + KEYS:
        on = on & p[c].eqNullSafe(t[f"_t_{c}"])
    joined = p.join(t, on, how)
    return joined.select(
        "grain", *KEYS, *[f"{m}_player" for m in MEASURES], *[f"{m}_team" for m in MEASURES],
        _share("runs", k).alias("runs_factor"), _share("deliveries", k).alias("deliveries_factor"),
        F.try_divide(F.col("strike_rate_player"), F.col("strike_rate_team")).alias("strike_rate_factor"))


def impact_by_grain(lines: DataFrame, player_id: str, grains=None, k: float = 7.5,
                    how: str = "left", outs_in_player_innings: bool = False) -> DataFrame:
    """Impact rows of one batter at each grain."""
    grains = grains_of(grains)
    return impact_factors(player_breakdown(lines, player_id, grains, outs_in_player_innings),
                          team_breakdown(lines, player_id, grains), k, how)


def region_segments(impact: DataFrame, home_country: str, sena: list[str] = SENA,
                    subcontinent: list[str] = SUBCONTINENT) -> DataFrame:
    """Overlapping segments of impact rows: Home, Away (other or NULL country), SENA, Subcontinent."""
    c = F.col("country")
    labels = F.array_compact(F.array(
        F.when(c == home_country, F.lit("Home")),
        F.when(c.isNull() | (c != home_country), F.lit("Away")),
        F.when(c.isin(*sena), F.lit("SENA")),
        F.when(c.isin(*subcontinent), F.lit("Subcontinent"))))
    return impact.select(F.explode(labels).alias("segment"), *impact.columns)


FACTORS = ["runs_factor", "deliveries_factor", "strike_rate_factor"]


def factor_consistency(impact: DataFrame, home_country: str, threshold: float = 0.9) -> DataFrame:
    """Per factor and scope (all, home, away): groups above the threshold, groups, exact median."""
    c = F.col("country")
    scopes = F.array_compact(F.array(F.lit("all"), F.when(c == home_country, F.lit("home")),
                                     F.when(c.isNull() | (c != home_country), F.lit("away"))))
    long = impact.select(F.explode(scopes).alias("scope"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])).alias("x"))
    stats = (long.groupBy("x.factor", "scope")
             .agg(F.count_if(F.col("x.value") > threshold).alias("n_above"),
                  F.count(F.lit(1)).alias("n_groups"),
                  F.median("x.value").alias("median")))
    spark = impact.sparkSession
    frame = spark.createDataFrame([(f, s) for f in FACTORS for s in ("all", "home", "away")],
                                  "factor string, scope string")
    return (frame.join(stats, ["factor", "scope"], "left")
            .select("factor", "scope", F.coalesce("n_above", F.lit(0)).cast("bigint").alias("n_above"),
                    F.coalesce("n_groups", F.lit(0)).cast("bigint").alias("n_groups"), "median"))


def impact_summary(segments: DataFrame, yearly: DataFrame, threshold: float = 0.9, last: int = 5) -> DataFrame:
    """Per segment and scope ('all', 'last5'): counts of better averages and passing factors, pooled ratios.

    Regional segments order their rows by season text then country; the
    'Overall' segment is the yearly rows ordered by year; NULLs sort first.
    """
    regional = segments.withColumn("_k1", F.col("season")).withColumn("_k2", F.col("country"))
    overall = (yearly.withColumn("segment", F.lit("Overall"))
               .withColumn("_k1", F.col("year").cast("string")).withColumn("_k2", F.lit(None).cast("string")))
    cols = ["segment", "_k1", "_k2", "year", "runs_player", "runs_team", "dismissals_player", "dismissals_team",
            "deliveries_player", "deliveries_team", "average_player", "average_team"] + FACTORS
    rows = regional.select(*cols).unionByName(overall.select(*cols))
    order_year = F.when(F.col("segment") == "Overall", F.col("year"))
    w = Window.partitionBy("segment").orderBy(order_year.desc_nulls_last(), F.col("_k1").desc_nulls_last(),
                                              F.col("_k2").desc_nulls_last())
    ranked = rows.withColumn("_from_end", F.row_number().over(w))
    scoped = ranked.select("*", F.explode(F.array_compact(F.array(
        F.lit("all"), F.when(F.col("_from_end") <= last, F.lit(f"last{last}"))))).alias("scope"))
    return scoped.groupBy("segment", "scope").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.col("average_player") > F.col("average_team")).alias("n_average_better"),
        *[F.count_if(F.col(f) > threshold).alias(f"n_{f}") for f in FACTORS],
        (F.sum("runs_player") / F.sum(F.coalesce("dismissals_player", F.lit(1)))).alias("average_player"),
        (F.sum("runs_team") / F.sum(F.coalesce("dismissals_team", F.lit(1)))).alias("average_team"),
        (100 * F.sum("runs_player") / F.sum(F.coalesce("deliveries_player", F.lit(1)))).alias("strike_rate_player"),
        (100 * F.sum("runs_team") / F.sum(F.coalesce("deliveries_team", F.lit(1)))).alias("strike_rate_team"))


def all_players_impact(lines: DataFrame, k: float = 7.5) -> DataFrame:
    """Yearly impact rows of every batter at once.

    Per (batter, match, innings, year) the batter's own runs and balls are
    subtracted from the innings totals of that year, and the innings' wickets
    of other players from its wicket count. Each join is keyed by innings, a
    group bounded by the players of one innings.
    """
    inn = ["match_id", "innings_number"]
    own = lines.groupBy(F.col("player_id").alias("batter_id"), *inn, "year").agg(
        F.sum("runs").alias("own_runs"), F.sum("balls").alias("own_balls"), F.sum("wickets").alias("own_outs"))
    faced = own.where("own_balls > 0")
    totals = lines.groupBy(*inn, "year").agg(F.sum("runs").alias("inn_runs"), F.sum("balls").alias("inn_balls"), F.sum("wickets").alias("inn_outs"))
    team = (faced.select("batter_id", *inn).distinct().join(totals, inn).join(own, ["batter_id", *inn, "year"], "left")
            .select("batter_id", *inn, "year",
                    (F.col("inn_runs") - F.coalesce("own_runs", F.lit(0))).alias("tr"),
                    (F.col("inn_balls") - F.coalesce("own_balls", F.lit(0))).alias("tb"),
                    (F.col("inn_outs") - F.coalesce("own_outs", F.lit(0))).alias("tw")))
    team_year = (team.groupBy("batter_id", "year", "match_id")
                 .agg(F.sum("tr").alias("tr"), F.sum("tb").alias("tb"), F.sum("tw").alias("tw"),
                      F.count_if(F.col("tb") > 0).alias("ti"))
                 .groupBy("batter_id", "year")
                 .agg(F.sum("tr").alias("runs"), F.sum("tb").alias("deliveries"),
                      F.count_if(F.col("ti") > 0).alias("matches"), F.sum("ti").alias("innings"),
                      F.nullif(F.sum("tw"), F.lit(0)).alias("dismissals"))
                 .where(F.col("deliveries") > 0))
    player_year = (faced.groupBy("batter_id", "year", "match_id")
                   .agg(F.sum("own_runs").alias("pr"), F.sum("own_balls").alias("pb"),
                        F.count(F.lit(1)).alias("pi"))
                   .groupBy("batter_id", "year")
                   .agg(F.sum("pr").alias("runs"), F.sum("pb").alias("deliveries"),
                        F.count(F.lit(1)).alias("matches"), F.sum("pi").alias("innings")))
    outs_year = lines.where("outs > 0").groupBy(F.col("player_id").alias("batter_id"), "year").agg(F.sum("outs").alias("dismissals"))
    player_year = player_year.join(outs_year, ["batter_id", "year"], "left")

    def finish(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "batter_id", "year",
            F.col("runs").cast("bigint").alias(f"runs_{suffix}"),
            F.col("deliveries").cast("bigint").alias(f"deliveries_{suffix}"),
            F.col("matches").cast("bigint").alias(f"matches_{suffix}"),
            F.col("innings").cast("bigint").alias(f"innings_{suffix}"),
            F.col("dismissals").cast("bigint").alias(f"dismissals_{suffix}"),
            ratio_min_one(F.col("runs"), F.col("dismissals")).alias(f"average_{suffix}"),
            (100 * F.col("runs") / F.col("deliveries")).alias(f"strike_rate_{suffix}"))

    out = finish(player_year, "player").join(finish(team_year, "team"), ["batter_id", "year"], "left")
    return out.select(
        F.col("batter_id").alias("player_id"), "year",
        *[f"{m}_player" for m in MEASURES], *[f"{m}_team" for m in MEASURES],
        _share("runs", k).alias("runs_factor"), _share("deliveries", k).alias("deliveries_factor"),
        F.try_divide(F.col("strike_rate_player"), F.col("strike_rate_team")).alias("strike_rate_factor"))
