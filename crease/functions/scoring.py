"""Fantasy points as one native Column expression.

The rules are data: bands and weights below compile into a chain of
``when`` expressions, so scoring stays inside whole-stage code generation.
NULL inputs count as 0, except that NULL runs are never a duck.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for every selected player.
SELECTION_POINTS = 4
# Batting: one point per run, one more per boundary (4 or 5 runs), two more per six.
BOUNDARY_BONUS = 1
SIX_BONUS = 2
# Milestones, not cumulative: (lowest runs, highest runs or None, points).
MILESTONES = [(50, 99, 8), (100, None, 16)]
# Strike-rate penalties, sr = 100 * runs / balls (100 with no balls):
# (lower bound or None, upper bound, upper bound inclusive, points).
STRIKE_RATE_BANDS = [(60, 70, True, -2), (50, 60, False, -4), (None, 50, False, -6)]
DUCK_POINTS = -2
# Bowling: per wicket and per maiden.
WICKET_POINTS = 25
MAIDEN_POINTS = 8
# Wicket hauls by exact count or minimum; exactly five wickets earns nothing extra.
HAUL_EXACT = {4: 8}
HAUL_AT_LEAST = (6, 16)
# Economy bonuses, eco = 6 * conceded / deliveries (6 with none):
# (lower bound or None, upper bound exclusive, points).
ECONOMY_BANDS = [(5, 6, 2), (None, 5, 4)]
# Fielding: per dismissal credited to the fielder.
FIELDING_POINTS = 7


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def batting_points(runs: Column, dismissals: Column, balls: Column, boundaries: Column, sixes: Column) -> Column:
    r, b = _z(runs), _z(balls)
    pts = r + BOUNDARY_BONUS * _z(boundaries) + SIX_BONUS * _z(sixes)
    milestone = F.lit(0)
    for lo, hi, p in reversed(MILESTONES):
        cond = (r >= lo) if hi is None else ((r >= lo) & (r <= hi))
        milestone = F.when(cond, F.lit(p)).otherwise(milestone)
    sr = F.when(b > 0, F.lit(100) * r / b).otherwise(F.lit(100.0))
    penalty = F.lit(0)
    for lo, hi, hi_incl, p in reversed(STRIKE_RATE_BANDS):
        upper = (sr <= hi) if hi_incl else (sr < hi)
        cond = upper if lo is None else ((sr >= lo) & upper)
        penalty = F.when(cond, F.lit(p)).otherwise(penalty)
    duck = F.when(runs.isNotNull() & (runs == 0) & (_z(dismissals) > 0), F.lit(DUCK_POINTS)).otherwise(F.lit(0))
    return pts + milestone + penalty + duck


def bowling_points(conceded: Column, wickets: Column, deliveries: Column, maidens: Column) -> Column:
    w, d, c = _z(wickets), _z(deliveries), _z(conceded)
    pts = WICKET_POINTS * w + MAIDEN_POINTS * _z(maidens)
    haul = F.when(w >= HAUL_AT_LEAST[0], F.lit(HAUL_AT_LEAST[1]))
    for n, p in HAUL_EXACT.items():
        haul = haul.when(w == n, F.lit(p))
    haul = haul.otherwise(F.lit(0))
    eco = F.when(d > 0, F.lit(6) * c / d).otherwise(F.lit(6.0))
    bonus = F.lit(0)
    for lo, hi, p in reversed(ECONOMY_BANDS):
        cond = (eco < hi) if lo is None else ((eco >= lo) & (eco < hi))
        bonus = F.when(cond, F.lit(p)).otherwise(bonus)
    return pts + haul + bonus


def fielding_points(fielding_dismissals: Column) -> Column:
    return FIELDING_POINTS * _z(fielding_dismissals)


def fantasy_points(batter_runs: Column, dismissals: Column, balls_faced: Column, boundaries: Column,
                   sixes: Column, conceded: Column, wickets: Column, deliveries: Column, maidens: Column,
                   fielding_dismissals: Column) -> Column:
    """Total points of one player in one match, as a bigint."""
    total = (F.lit(SELECTION_POINTS)
             + batting_points(batter_runs, dismissals, balls_faced, boundaries, sixes)
             + bowling_points(conceded, wickets, deliveries, maidens)
             + fielding_points(fielding_dismissals))
    return total.cast("bigint")


def fantasy_points_of_row() -> Column:
    """``fantasy_points`` over the standard player-match measure columns."""
    c = F.col
    return fantasy_points(c("batter_run_sum"), c("dismissals"), c("balls_faced"), c("boundary_count"),
                          c("six_count"), c("total_run_sum"), c("wicket_sum"), c("deliveries"),
                          c("maiden_count"), c("fielding_wicket_sum"))
