"""Cross-checks on real tables: requested vs all users, hot-item splitting, CSV round trip, approximations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearfolk import config
from nearfolk.operators import approx, neighbors, prepare
from nearfolk.plans import jobs
from nearfolk.plans.recommend import recommend, requested_users
from nearfolk.sources import sinks, tables
from tests.compare import normalise
from tests.conftest import data_dir
from tests.fixtures import movies_df


@pytest.fixture(scope="module")
def small(spark):
    folder = data_dir("sf0.001")
    cells = prepare.prepare_cells(tables.ratings(spark, folder)).cache()
    return folder, cells, tables.movies(spark, folder)


def test_requested_equals_all_restricted(spark, small):
    folder, cells, movies = small
    targets = requested_users(tables.rating_requests(spark, folder))
    some = recommend(cells, movies, targets=targets)
    every = recommend(cells, movies).join(targets, "user_id", "left_semi")
    assert normalise(some.collect()) == normalise(every.collect())


@pytest.mark.parametrize("preset", ["default", "unfiltered", "seen"])
def test_hot_item_split_changes_nothing(spark, small, preset):
    _, cells, movies = small
    plain = recommend(cells, movies, preset=preset, max_rows_per_split=None)
    split = recommend(cells, movies, preset=preset, max_rows_per_split=3)
    assert normalise(plain.collect()) == normalise(split.collect())


def test_distance_symmetric_and_knn_bounded(spark, small):
    _, cells, _ = small
    from nearfolk.operators.similarity import user_distances

    d = {(r.user_id, r.neighbor_id): (r.n_common, r.distance) for r in user_distances(cells).collect()}
    assert all(d[(v, u)][0] == n and d[(v, u)][1] == pytest.approx(x) for (u, v), (n, x) in d.items())
    nb = neighbors.knn(cells, k=3)
    assert nb.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 3
    assert nb.where("user_id = neighbor_id").count() == 0


def test_csv_export_round_trip(spark):
    odd_titles = [
        (1, 'Say "Hi", Bob (1999)', None),
        (2, " leading and trailing ", None),
        (3, "", None),
        (4, "Comma, The", None),
    ]
    recs = spark.createDataFrame(
        [(1, 1, 1, 4.5, odd_titles[0][1]), (1, 2, 2, 4.0, odd_titles[1][1]), (1, 3, 3, 3.5, ""),
         (1, 4, 4, 3.0, odd_titles[3][1]), (1, 5, 5, 2.0, None)],
        "user_id bigint, rank int, item_id bigint, score double, title string",
    )
    path = config.run_path(spark, "csv_round_trip_test")
    sinks.export_csv(recs, path)
    back = sinks.read_csv(spark, path, recs.schema)
    assert sorted(back.collect()) == sorted(recs.collect())
    text = "".join(open(p).read() for p in __import__("glob").glob(path.replace("file:", "") + "/part-*"))
    assert text.startswith("user_id,rank,item_id,score,title")
    assert '"Say ""Hi"", Bob (1999)"' in text and '""' in text


def test_export_job_reads_back_recommendations(spark):
    folder = data_dir("sf0.001")
    exported = jobs.export_recommendations_csv(spark, folder)
    direct = jobs.recommend_all_users(spark, folder)
    assert normalise(exported.collect()) == normalise(direct.collect())


def test_approx_distinct_raters_within_bounds(spark):
    ratings = tables.ratings(spark, data_dir("sf0.01"), ("user_id", "item_id"))
    est = {r.item_id: r.n_raters for r in approx.approx_item_distinct_raters(ratings).collect()}
    exact = {
        r.item_id: r.n
        for r in ratings.where("item_id IS NOT NULL").groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    off = sum(1 for i in exact if abs(est[i] - exact[i]) > 0.05 * exact[i])
    assert off <= 0.01 * len(exact)


def test_popular_items_thresholds(spark):
    ratings = tables.ratings(spark, data_dir("sf0.01"), ("item_id",))
    got = {r.item_id: r.n_rows for r in approx.popular_items(ratings).collect()}
    counts = {r.item_id: r["count"] for r in ratings.where("item_id IS NOT NULL").groupBy("item_id").count().collect()}
    total = sum(counts.values())
    assert {i for i, n in counts.items() if n > 0.005 * total} <= got.keys()
    assert not any(counts[i] < 0.004 * total for i in got)
    assert all(abs(got[i] - counts[i]) <= 0.001 * total for i in got)


def test_approx_knn_recall(spark):
    folder = data_dir("sf0.01")
    approx_nb = jobs.approx_knn(spark, folder)
    exact = jobs.knn(spark, folder)
    a = {(r.user_id, r.neighbor_id) for r in approx_nb.collect()}
    e = {(r.user_id, r.neighbor_id) for r in exact.collect()}
    assert len(a & e) >= 0.9 * len(e)


def test_factorised_model_shape(spark):
    cells = prepare.prepare_cells(tables.ratings(spark, data_dir("sf0.001")))
    from nearfolk.operators.factorisation import factorised_recommendations

    out = factorised_recommendations(cells, n=3)
    assert out.columns == ["user_id", "rank", "item_id", "predicted"]
    assert out.join(cells, ["user_id", "item_id"]).count() == 0
    per_user = out.groupBy("user_id").count().agg(F.max("count")).first()[0]
    assert per_user <= 3
    items = cells.select("item_id").distinct().count()
    unfinished = cells.groupBy("user_id").count().where(F.col("count") < items)
    assert out.select("user_id").distinct().count() == unfinished.count()


def test_movies_helper_titles(spark):
    assert [r.title for r in movies_df(spark, [3]).collect()] == ["Item 3"]


def test_csv_fields_that_need_quotes(spark, tmp_path):
    titles = [" edge ", 'say "hi", twice', "two\nlines", "", None, "plain", "tab\t", "carriage\rreturn", '"']
    df = spark.createDataFrame(list(enumerate(titles)), "item_id long, title string").repartition(3)
    sinks.export_csv(df, f"{tmp_path}/titles")
    assert sorted(sinks.read_csv(spark, f"{tmp_path}/titles", df.schema).collect()) == sorted(df.collect())
    text = "\n".join(path.read_text() for path in tmp_path.glob("titles/part-*"))
    assert '" edge "' in text and "\n5,plain" in text and text.count("item_id,title") == 3


def test_recommends_from_csv_files(spark, tmp_path):
    ratings = [(u, i, 1 + (u * i) % 5, 1600000000) for u in range(14) for i in range(14) if (u + i) % 9]
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n" + "".join(f"{u},{i},{r}.0,{t}\n" for u, i, r, t in ratings))
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n" + "".join(f'{i},"Film ""{i}"", The (1999)",Drama\n' for i in range(14)))
    stored = tables.csv_ratings(spark, f"{tmp_path}/ratings.csv")
    recs = recommend(prepare.prepare_cells(stored), tables.csv_movies(spark, f"{tmp_path}/movies.csv")).collect()
    assert stored.count() == len(ratings) and stored.first().rated_at.year == 2020
    assert recs and all(r.title == f'Film "{r.item_id}", The (1999)' for r in recs)
