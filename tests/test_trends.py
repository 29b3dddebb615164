"""Stretches of windows in which a hashtag stayed in the top ten."""

from datetime import timedelta

from murmuration.plans import trending


def test_stretches_rebuild_the_ranking(spark, tables):
    ranked = {(r["tag"], r["window_start"]): r for r in trending.trending_hashtags(spark, tables).collect()}
    covered = set()
    step = timedelta(seconds=30)
    for s in trending.trend_lifetimes(spark, tables).collect():
        windows = [(s["tag"], s["first_window"] + i * step) for i in range(s["n_windows"])]
        assert windows[-1][1] == s["last_window"]
        assert (s["tag"], s["first_window"] - step) not in ranked and (s["tag"], s["last_window"] + step) not in ranked
        rows = [ranked[w] for w in windows]
        assert s["best_rank"] == min(r["rank"] for r in rows) and s["peak_n"] == max(r["n"] for r in rows)
        assert s["peak_window"] == next(r["window_start"] for r in rows if r["n"] == s["peak_n"])
        covered.update(windows)
    assert covered == set(ranked)
