import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.plans.forecast import drawn_shares, exact_shares, season_forecast

GAMES = "Season int, Tm string, Link string, Game_Week int, PF int, PA int, HA int, scraped_at int, games_id long"
TEAMS = "team_id long, Tm string, league string, division string"
# Both divisions play on after week 8; E has no known game and X isn't registered.
PLAYED = [
    ("g1", 1, "A", 20, "B", 10), ("g2", 2, "B", 14, "C", 14), ("g3", 3, "C", 3, "D", 24), ("g4", 5, "D", 17, "A", 30), ("g5", 8, "A", 7, "X", 9),
    ("g6", 9, "A", 21, "B", 3), ("g7", 10, "B", 10, "C", 10), ("g8", 10, "D", 0, "E", 3), ("g9", 12, "C", 6, "A", 13), ("g10", 13, "E", 20, "D", 23),
]
REGISTER = [(1, "A", "L", "one"), (2, "B", "L", "one"), (3, "C", "L", "one"), (4, "D", "L", "two"), (5, "E", "L", "two"), (6, "Z", "L", "two")]


def scrapes(season=2020, played=PLAYED):
    rows = []
    for link, week, home, home_points, guest, guest_points in played:
        rows += [[season, home, link, week, home_points, guest_points, 1, 5, 0], [season, guest, f"{link}?ref=1", None, guest_points, home_points, 0, 5, 0]]
    # An earlier scrape that is wrong, a game with one side only and one without a week.
    rows += [[season, "A", "g1", 1, 0, 50, 1, 4, 0], [season, "A", "alone", 3, 9, 0, 1, 5, 0], [season, "A", "never", None, 9, 0, 1, 5, 0], [season, "B", "never", None, 0, 9, 0, 5, 0]]
    return [(*row[:-1], i) for i, row in enumerate(rows)]


def strengths(played):
    """Newton's method on a dense matrix: one strength per team, the home edge last."""
    names = sorted({name for game in played for name in (game[2], game[4])})
    x, y = [], []
    for _, week, home, home_points, guest, guest_points in played:
        if week <= 8:
            row = np.zeros(len(names) + 1)
            row[names.index(home)], row[names.index(guest)], row[-1] = 1, -1, 1
            x += [row, -row]
            y += [home_points > guest_points, guest_points > home_points]
    x, y, w = np.array(x), np.array(y, float), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (p - y) + w)
    return dict(zip(names, w[:-1], strict=True)), w[-1]


def by_enumeration(played):
    """Expected wins and title chances over every way the season can end."""
    strength, edge = strengths(played)
    wins = dict.fromkeys(strength, 0.0)
    coming = []
    for _, week, home, home_points, guest, guest_points in played:
        if week > 8:
            coming.append((home, guest, 1 / (1 + np.exp(-(strength[home] - strength[guest] + edge)))))
        else:
            wins[home] += (np.sign(home_points - guest_points) + 1) / 2
            wins[guest] += (np.sign(guest_points - home_points) + 1) / 2
    expected, titles = dict.fromkeys(wins, 0.0), dict.fromkeys(wins, 0.0)
    for ends in itertools.product([True, False], repeat=len(coming)):
        final, chance = dict(wins), 1.0
        for (home, guest, p), home_wins in zip(coming, ends, strict=True):
            final[home if home_wins else guest] += 1
            chance *= p if home_wins else 1 - p
        for team in final:
            expected[team] += chance * final[team]
        for division in ("ABC", "DE"):
            top = [team for team in division if final[team] == max(final[other] for other in division)]
            for team in top:
                titles[team] += chance / len(top)
    return expected, titles


def test_equals_enumeration_of_all_endings(spark):
    other = [(link, week, home, b, guest, a) for link, week, home, a, guest, b in PLAYED]
    games = spark.createDataFrame(scrapes() + scrapes(2021, other), GAMES)
    found = season_forecast(games, spark.createDataFrame(REGISTER, TEAMS)).collect()
    assert sorted((row["Season"], row["Tm"]) for row in found) == [(season, team) for season in (2020, 2021) for team in "ABCDE"]
    for season, played in ((2020, PLAYED), (2021, other)):
        expected, titles = by_enumeration(played)
        for row in found:
            if row["Season"] == season:
                assert row["expected_wins"] == pytest.approx(expected[row["Tm"]], abs=1e-5)
                assert row["title_chance"] == pytest.approx(titles[row["Tm"]], abs=0.01)
    a = next(row for row in found if row["Season"] == 2020 and row["Tm"] == "A")
    assert (a["wins"], a["games_left"], a["final_wins"]) == (2.0, 2, 4.0)


def test_later_scores_change_only_final_wins(spark):
    games, teams = spark.createDataFrame(scrapes(), GAMES), spark.createDataFrame(REGISTER, TEAMS)
    later = F.substring_index("Link", "?", 1).isin("g6", "g7", "g8", "g9", "g10")
    changed = games.withColumn("PF", F.when(later, F.col("PF") + 7 * F.col("HA")).otherwise(F.col("PF")))
    before, after = ({row["team_id"]: row.asDict() for row in season_forecast(rows, teams).collect()} for rows in (games, changed))
    assert [row.pop("final_wins") for row in before.values()] != [after[team].pop("final_wins") for team in before]
    assert before == after


def test_seasons_without_known_games_and_empty_tables(spark):
    teams = spark.createDataFrame(REGISTER, TEAMS)
    late = season_forecast(spark.createDataFrame(scrapes(played=PLAYED[5:6]), GAMES).where("Link like 'g6%'"), teams).collect()
    assert {row["expected_wins"] for row in late} == {0.5}
    assert season_forecast(spark.createDataFrame([], GAMES), teams).count() == 0


def test_exact_title_chances_agree_with_playing_out_the_season():
    # Five teams meet in rounds; each also has two games against others.
    chances = {(i, j): 0.2 + 0.1 * ((3 * i + j) % 7) for i in range(5) for j in range(i + 1, 5)}
    schedules = [[] for _ in range(5)]
    for seed, ((i, j), chance) in enumerate(chances.items()):
        schedules[i].append((seed, True, chance))
        schedules[j].append((seed, False, 1 - chance))
    for i, games in enumerate(schedules):
        games += [(100 + i, True, 0.5), (200 + i, False, 0.3 + 0.1 * i)]
    met = Counter(seed for games in schedules for seed, _, _ in games)
    exact = exact_shares([6, 4, 5, 8, 2], schedules, met)
    assert exact.sum() == pytest.approx(1, abs=1e-12)
    np.testing.assert_allclose(exact, drawn_shares([6, 4, 5, 8, 2], schedules, met, 2, 40_000), atol=0.01)
    assert exact_shares([6, 4, 5, 8, 2], schedules, met, cells=100) is None


def test_title_chances_are_exact(spark):
    found = season_forecast(spark.createDataFrame(scrapes(), GAMES), spark.createDataFrame(REGISTER, TEAMS)).collect()
    _, titles = by_enumeration(PLAYED)
    for row in found:
        assert row["title_chance"] == pytest.approx(titles[row["Tm"]], abs=1e-5)
