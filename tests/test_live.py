import datetime
import math

import pytest

from formcast.plans.market import betting_returns
from formcast.sources.tables import LINE_MOVES_SCHEMA
from formcast.streaming.live import stream_win_probabilities

SINCE = datetime.date(2024, 8, 1)
GAME = "/games/20240908-a-b.htm"


def line(move_id, hour, spread, team="A", link=GAME, day=7):
    at = datetime.datetime(2024, 9, day, hour)
    return (move_id, link, "book", team, spread, None, -110, at, at)


LINES = [
    line(1, 9, -3.0),
    line(2, 12, -7.0),
    line(3, 12, -6.5),
    line(4, 8, 3.0, team="B"),
    line(5, 13, -20.0, day=8),  # at kick-off
    line(6, 9, -3.0, link="/games/20240731-a-b.htm"),  # before the season
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 2, 4, 1, 3, 0]])
def test_order_restarts_and_repeats_change_nothing(spark, tmp_path, order):
    games = [(datetime.date(2023, 9, 1 + i % 28), float(i % 21 - 10), int((i * 7) % 20 > i % 21)) for i in range(200)]
    current = spark.createDataFrame([*games, (datetime.date(2024, 9, 1), 50.0, 1)], "Game_Date date, Spread double, Result int")
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for part in (order[:3], order[2:]):  # one line is delivered twice
        spark.createDataFrame([LINES[i] for i in part], LINE_MOVES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        found = stream_win_probabilities(spark, feed, state, current, SINCE)
    rows = {row["Tm"]: row for row in found.collect()}
    assert set(rows) == {"A", "B"} and found.count() == 2
    assert (rows["A"]["move_id"], rows["A"]["spread"], rows["A"]["lines"]) == (3, -6.5, 3)
    assert (rows["B"]["move_id"], rows["B"]["lines"]) == (4, 1)
    fit = spark.read.parquet(f"{state}/model").first()
    for team, spread, first in (("A", -6.5, -3.0), ("B", 3.0, 3.0)):
        chances = [1 / (1 + math.exp(-fit["intercept"] - fit["weight"] * x)) for x in (spread, first)]
        assert [rows[team]["probability"], rows[team]["first_probability"]] == pytest.approx(chances)


def test_returns_of_bets(spark):
    games = spark.createDataFrame([(1, "A", "g1?x=1", 20, 10), (2, "B", "g2", 7, 7), (3, "C", "g3", 3, 9), (4, "D", "g4", 9, 3)], "games_id long, Tm string, Link string, PF int, PA int")
    predictions = spark.createDataFrame([(1, 2024, 0.8, 1), (2, 2024, 0.6, 1), (3, 2024, 0.7, 1), (4, 2024, 0.4, 0)], "games_id long, Season int, probability double, predicted int")
    lines = [("g1", "A", "x", -200), ("g2", "B", "x", 150), ("g3", "C", "x", 100), ("g4", "D", "x", 100), ("g1", "B", "x", 900), ("g1", "A", "y", 0)]
    (row,) = betting_returns(predictions, games, spark.createDataFrame(lines, "Link string, Tm string, book string, moneyline int")).collect()
    assert (row["Season"], row["book"], row["bets"], row["won"]) == (2024, "x", 3, 1)
    assert (row["profit"], row["roi"], row["win_rate"]) == pytest.approx((-0.5, -0.5 / 3, 1 / 3))
    assert (row["model_rate"], row["market_rate"]) == pytest.approx((0.7, (2 / 3 + 0.4 + 0.5) / 3))
