"""Scorecards, career records and ground conditions, and keeping one copy of every match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.partitions import tasks_for

BALL_KEYS = ["match_id", "innings_number", "over_number", "ball"]


def keep_latest_copy(balls: DataFrame) -> DataFrame:
    """Each match's rows of its latest day only, and each of its deliveries once; a match without any day is kept.

    The rows are dealt by match, to as many tasks as they need, and sorted once:
    the latest day comes first, and copies of a delivery follow each other. Later
    aggregates by match need no other shuffle.
    """
    ordered = Window.partitionBy("match_id").orderBy(F.col("dt").desc_nulls_last(), *BALL_KEYS[1:])
    ball = F.struct("dt", *BALL_KEYS[1:])
    marked = balls.repartition(tasks_for(balls), "match_id").withColumns({"_latest": F.first("dt").over(ordered), "_copy": ball.eqNullSafe(F.lag(ball).over(ordered))})
    return marked.where(F.col("dt").eqNullSafe(F.col("_latest")) & ~F.col("_copy")).drop("_latest", "_copy")


def repair_matches(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """``landed`` in full, and one copy of every other stored match; dealt by day, and sorted by day and match.

    What goes is found on (match, day) pairs alone. Each pair that goes then joins the
    deliveries of its day as a row of its own, sorted ahead of them, so the wide rows are
    shuffled and sorted once, for the copies and for writing by day alike.
    """
    days = stored.select("match_id", "dt").distinct().withColumn("_latest", F.max("dt").over(Window.partitionBy("match_id")))
    replaced = landed.select("match_id").distinct().withColumn("_replaced", F.lit(True))
    gone = days.join(replaced, "match_id", "left").where(F.col("_replaced") | ~F.col("dt").eqNullSafe(F.col("_latest")))
    rows = (stored.withColumn("_kind", F.lit("stored")).unionByName(landed.withColumn("_kind", F.lit("landed")))
            .unionByName(gone.select("match_id", "dt", F.lit("gone").alias("_kind")), allowMissingColumns=True))
    ordered = Window.partitionBy("dt", "match_id").orderBy("_kind", *BALL_KEYS[1:])
    ball = F.struct("_kind", *BALL_KEYS[1:])
    marked = rows.repartition(tasks_for(stored), "dt").withColumns({"_first": F.first("_kind").over(ordered), "_copy": ball.eqNullSafe(F.lag(ball).over(ordered))})
    kept = (F.col("_kind") == "landed") | ((F.col("_kind") == "stored") & (F.col("_first") != "gone") & ~F.col("_copy"))
    return marked.where(kept).select(stored.columns)


def match_scorecards(roles: DataFrame) -> DataFrame:
    """One line per player and match from the role measures; a role the player did not have is NULL."""
    names = F.greatest(F.max("bat_name"), F.max("bowl_name"), F.max("field_name"))

    def total(measure: str, taken: str) -> Column:
        return F.sum(F.when(F.col(taken) > 0, F.col(measure)))

    return roles.groupBy("match_id", "dt", "player_id").agg(
        names.alias("player_name"), total("bat_runs", "bat_balls").alias("runs"), total("bat_balls", "bat_balls").alias("balls"),
        total("bat_out", "bat_balls").alias("dismissals"), total("bat_four", "bat_balls").alias("boundaries_count"),
        total("bat_six", "bat_balls").alias("sixes_count"), total("bowl_runs", "bowl_balls").alias("runs_conceded"),
        total("bowl_balls", "bowl_balls").alias("balls_bowled"), total("bowl_wickets", "bowl_balls").alias("wickets"),
        total("bowl_maidens", "bowl_balls").alias("maidens"), total("fielding", "field_records").alias("fielding_dismissals"))


def career_records(balls: DataFrame) -> DataFrame:
    """Batting and bowling records per format, gender and player, from one copy of every match.

    A player run out without facing a ball has a dismissal but, without any
    ball faced or bowled in the format, no row.
    """
    c, none = F.col, F.lit(0).cast("bigint")

    def part(player: str, name: Column, faced: int, runs: Column, out: int, bowled: int, conceded: Column, wickets: Column) -> Column:
        return F.struct(c(player).alias("player_id"), name.alias("name"), F.lit(faced).alias("faced"), runs.alias("runs"), F.lit(out).alias("out"),
                        F.lit(bowled).alias("bowled"), conceded.alias("conceded"), wickets.alias("wickets"))

    parts = F.array(part("batter_id", c("batter_name"), 1, c("batter_runs"), 0, 0, none, none),
                    part("bowler_id", c("bowler_name"), 0, none, 0, 1, c("total_runs"), c("is_wicket")),
                    part("wicket_player_id", F.lit(None).cast("string"), 0, none, 1, 0, none, none))
    needed = balls.select(*BALL_KEYS, "dt", "match_type", "gender", "batter_id", "batter_name", "batter_runs", "bowler_id", "bowler_name",
                          "total_runs", "is_wicket", "wicket_player_id")
    keys, sums = ["match_id", "innings_number", "match_type", "gender", "player_id"], [F.sum(m).alias(m) for m in ("faced", "runs", "out", "bowled", "conceded", "wickets")]
    # Summed per name first: Spark sorts all rows for the greatest of texts, but only hashes them for sums.
    spelt = keep_latest_copy(needed).select(*keys[:-1], F.inline(parts)).where("player_id is not null").groupBy(*keys, "name").agg(*sums)
    innings = spelt.groupBy(*keys).agg(F.max("name").alias("name"), *sums)
    batted, bowled = c("faced") > 0, c("bowled") > 0
    careers = innings.groupBy("match_type", "gender", "player_id").agg(
        F.max("name").alias("player_name"), F.count_if(batted).alias("innings_batted"), F.sum("runs").alias("runs"),
        F.max(F.when(batted, c("runs"))).alias("highest_score"), F.count_if(c("runs").between(50, 99)).alias("fifties"),
        F.count_if(c("runs") >= 100).alias("hundreds"), F.sum("out").alias("dismissals"), F.count_if(bowled).alias("innings_bowled"),
        F.sum("conceded").alias("runs_conceded"), F.sum("wickets").alias("wickets"), F.count_if(c("wickets") >= 5).alias("five_wickets"),
        F.max(F.when(bowled, F.struct("wickets", (-c("conceded")).alias("saved")))).alias("best"))
    return careers.where("innings_batted > 0 or innings_bowled > 0").select(
        "match_type", "gender", "player_id", "player_name", "innings_batted", "runs", "highest_score", "fifties", "hundreds", "dismissals",
        F.try_divide(c("runs").cast("double"), c("dismissals")).alias("batting_average"), "innings_bowled", "runs_conceded", "wickets", "five_wickets",
        c("best.wickets").alias("best_wickets"), (-c("best.saved")).alias("best_runs"),
        F.try_divide(c("runs_conceded").cast("double"), c("wickets")).alias("bowling_average"))


def venue_conditions(balls: DataFrame) -> DataFrame:
    """First-innings totals and who wins, per ground and gender, over T20 matches with two innings."""
    needed = balls.where("match_type = 'T20' and innings_number in (0, 1)").select(
        *BALL_KEYS, "dt", "venue_name", "gender", "toss", "batter_team", "total_runs")
    first, second = F.col("innings_number") == 0, F.col("innings_number") == 1
    matches = (keep_latest_copy(needed).groupBy("match_id", "venue_name", "gender", "toss")
               .agg(F.sum(F.when(first, F.col("total_runs"))).alias("set"), F.sum(F.when(second, F.col("total_runs"))).alias("chased"),
                    F.max(F.when(first, F.col("batter_team"))).alias("setter"), F.max(F.when(second, F.col("batter_team"))).alias("chaser"))
               .where("set is not null and chased is not null")
               .withColumn("winner", F.expr("case when set > chased then setter when chased > set then chaser end")))
    return (matches.groupBy("venue_name", "gender")
            .agg(F.count("*").alias("n_matches"), F.avg("set").alias("first_innings_mean"), F.count("winner").alias("n_decided"),
                 F.count_if(F.col("chased") > F.col("set")).alias("chases"), F.count_if(F.col("winner") == F.col("toss")).alias("tosses"))
            .select("venue_name", "gender", "n_matches", "first_innings_mean", "n_decided",
                    F.try_divide(F.col("chases").cast("double"), F.col("n_decided")).alias("chase_win_share"),
                    F.try_divide(F.col("tosses").cast("double"), F.col("n_decided")).alias("toss_win_share")))
