import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formcast.plans.features import EMA_INPUTS, form_as_known
from formcast.sources.tables import read_games


def by_pandas(games, current, team, season):
    """Form of one team season, game by game."""
    versions = games[(games.FullTeam == team) & (games.Season == season)]
    for row in current[(current.FullTeam == team) & (current.Season == season)].itertuples():
        week = math.inf if pd.isna(row.Game_Week) else row.Game_Week
        earlier = versions[versions.Game_Week < week]
        known = earlier[earlier.scraped_at < pd.Timestamp(row.Game_Date)]
        known = known.sort_values(["Game_Week", "scraped_at", "games_id"]).drop_duplicates("Game_Week", keep="last")[::-1]
        weights = 0.4 ** np.arange(len(known))
        means = []
        for column in EMA_INPUTS:
            values = known[column].to_numpy(float)
            there = ~np.isnan(values)
            means.append((values * weights)[there].sum() / weights[there].sum() if there.any() else np.nan)
        revised = (~known.games_id.isin(current.games_id)).sum()
        yield row.games_id, len(known), earlier.Game_Week.nunique() - len(known), revised, *means


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_pandas(spark, folder, request):
    games = read_games(spark, request.getfixturevalue(folder))
    found = form_as_known(games).toPandas().set_index("games_id")
    rows = games.toPandas()
    current = rows.sort_values(["scraped_at", "games_id"]).drop_duplicates(["FullTeam", "Season", "Game_Week"], keep="last")
    assert sorted(found.index) == sorted(current.games_id)
    assert found.revised.sum() > 0 and found.unknown.sum() > 0
    for team, season in current[["FullTeam", "Season"]].drop_duplicates().head(60).itertuples(index=False):
        for games_id, *expected in by_pandas(rows, current, team, season):
            got = found.loc[games_id, ["known", "unknown", "revised", *(f"EMA_{c}" for c in EMA_INPUTS)]].to_numpy(float)
            np.testing.assert_allclose(got, np.array(expected, float), rtol=1e-9)


def test_later_scrapes_of_earlier_weeks_change_no_mean(spark, small):
    games = read_games(spark, small).where("Season >= 2023").cache()
    later = games.withColumns({"PF": F.col("PF") + 50, "games_id": F.col("games_id") + 10**9, "scraped_at": F.expr("scraped_at + interval 3 years")})
    columns = ["FullTeam", "Season", "Game_Week", "known", *(f"EMA_{c}" for c in EMA_INPUTS)]
    before, after = (form_as_known(x).select(columns) for x in (games, games.unionByName(later)))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
