"""Fantasy points from the Spark expression equal a plain-Python scoring of the same measures."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions.scoring import fantasy_points


def plain_points(runs, outs, balls, fours, sixes, conceded, wickets, deliveries, maidens, fielding):
    def z(v):
        return 0 if v is None else v
    r, b = z(runs), z(balls)
    pts = 4 + r + z(fours) + 2 * z(sixes)
    pts += 16 if r >= 100 else 8 if r >= 50 else 0
    sr = 100 * r / b if b > 0 else 100.0
    pts += -6 if sr < 50 else -4 if sr < 60 else -2 if sr <= 70 else 0
    if runs is not None and runs == 0 and z(outs) > 0:
        pts -= 2
    w, d, c = z(wickets), z(deliveries), z(conceded)
    pts += 25 * w + 8 * z(maidens) + (8 if w == 4 else 16 if w >= 6 else 0)
    eco = 6 * c / d if d > 0 else 6.0
    pts += 4 if eco < 5 else 2 if eco < 6 else 0
    return pts + 7 * z(fielding)


small = st.one_of(st.none(), st.integers(min_value=0, max_value=150))
cases = st.lists(st.tuples(*[small] * 10), min_size=1, max_size=300)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=cases)
def test_points_match_plain_scoring(spark, rows):
    schema = ", ".join(f"c{i} bigint" for i in range(10))
    df = spark.createDataFrame(rows, schema)
    got = [r.p for r in df.select(fantasy_points(*[F.col(f"c{i}") for i in range(10)]).alias("p")).collect()]
    assert got == [plain_points(*row) for row in rows]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.floats(min_value=0, max_value=1e6, allow_nan=False),
                                  st.fractions(min_value=0, max_value=1000, max_denominator=400).map(float)),
                       min_size=1, max_size=200))
def test_card_rounding_is_half_even_on_the_scaled_value(spark, values):
    from crease.functions.ratios import round_half_even_2
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.select(round_half_even_2(F.col("x")).alias("v")).collect()]
    assert got == [round(v * 100) / 100 for v in values]
