import numpy as np
import pytest

from formcast.operators import potentials
from formcast.plans.ratings import team_ratings

COLUMNS = "Season int, FullTeam string, Opp string, PF int, PA int"


def by_numpy(rows):
    """Ratings of one season from the dense matrix of all games."""
    names = sorted({name for row in rows for name in row[1:3]})
    games = np.zeros((len(rows), len(names)))
    for game, row in zip(games, rows, strict=True):
        game[names.index(row[1])] += 1
        game[names.index(row[2])] -= 1
    # The shortest solution sums to 0 within each linked group.
    return dict(zip(names, np.linalg.lstsq(games, np.array([row[3] - row[4] for row in rows], float), rcond=None)[0], strict=True))


def season(year, leagues, rng):
    rows = []
    for league, teams in enumerate(leagues):
        for team in range(teams):
            for step in (1, 2, 3):
                rows.append((year, f"{league}-{team}", f"{league}-{(team + step) % teams}", int(rng.integers(0, 50)), int(rng.integers(0, 50))))
    return rows


def test_equals_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    # Leagues that never meet, a chain of teams, a team met only as an opponent, repeated games and one against itself.
    seasons = {
        2020: season(2020, [9, 14, 5], rng),
        2021: [(2021, f"t{i}", f"t{i + 1}", i, 20) for i in range(25)] + [(2021, "a", "b", 9, 3)] * 3 + [(2021, "a", "a", 5, 1)],
        2022: [(2022, "x", "y", 10, 10), (2022, "y", "x", 10, 10)],
    }
    found = team_ratings(spark, spark.createDataFrame([row for rows in seasons.values() for row in rows], COLUMNS)).collect()
    expected = {(year, team): value for year, rows in seasons.items() for team, value in by_numpy(rows).items()}
    assert {(row["Season"], row["team"]) for row in found} == set(expected)
    for row in found:
        own = [game for game in seasons[row["Season"]] if game[1] == row["team"]]
        assert row["rating"] == pytest.approx(expected[row["Season"], row["team"]], abs=1e-6)
        assert row["games"] == len(own)
        assert row["schedule"] == (pytest.approx(np.mean([expected[game[0], game[2]] for game in own]), abs=1e-6) if own else None)


def test_no_games_give_no_ratings(spark):
    assert team_ratings(spark, spark.createDataFrame([], COLUMNS)).count() == 0


def test_only_groups_too_large_for_one_task_take_steps(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = season(2023, [9, 14, 5], rng)
    table = spark.createDataFrame(rows, COLUMNS)
    by_steps, stepped = potentials._values_by_steps, []

    def watched(spark, pairs, *rest):
        stepped.append({row["node"].split("-")[0] for row in pairs.select("node").distinct().collect()})
        return by_steps(spark, pairs, *rest)

    monkeypatch.setattr(potentials, "_values_by_steps", watched)
    whole = {row["team"]: row["rating"] for row in team_ratings(spark, table).collect()}
    assert stepped == []
    monkeypatch.setattr(potentials, "MOST_NODES", 10)
    parted = {row["team"]: row["rating"] for row in team_ratings(spark, table).collect()}
    assert stepped == [{"1"}]
    assert whole == pytest.approx(by_numpy(rows), abs=1e-6)
    assert parted == pytest.approx(by_numpy(rows), abs=1e-6)
