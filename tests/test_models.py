"""Each model must beat a naive baseline on held-out rows, without leaking them into training."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from statistics import fmean, median

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import query_duckdb, query_duckdb_rows, rows, write_tables
from waxledger.models.forecast import forecast_acquisitions
from waxledger.models.performers import resolve_artists
from waxledger.models.ratings import predict_ratings
from waxledger.models.recommendations import recommend_releases
from waxledger.models.releases import predict_genres, predict_release_years
from waxledger.models.segments import cluster_folders
from waxledger.plans.common_sql import DATED_ITEMS


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def group_into_sets(pairs) -> dict:
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def test_genre_predictions_beat_most_common_genre_baseline(spark, sample):
    genres = group_into_sets(
        query_duckdb_rows(
            sample, "FROM release_genres SEMI JOIN releases USING (release_id)"
        )
    )
    stored_releases = {
        release
        for (release,) in query_duckdb_rows(sample, "SELECT release_id FROM releases")
    }
    training_counts = Counter(
        genre for release in genres if release % 5 for genre in genres[release]
    )
    ((most_common_genre, _),) = training_counts.most_common(1)
    predicted = dict(predict_genres(spark, sample).collect())

    held_out = [release for release in genres if release % 5 == 0]
    assert set(predicted) == {*held_out, *(stored_releases - set(genres))}
    assert set(predicted.values()) <= set(training_counts)
    baseline_accuracy = fmean(
        most_common_genre in genres[release] for release in held_out
    )
    assert (
        fmean(predicted[release] in genres[release] for release in held_out)
        >= baseline_accuracy + 0.3
    )


def test_year_predictions_beat_median_baseline(spark, sample):
    years = dict(query_duckdb_rows(sample, "SELECT release_id, year FROM releases"))
    valid_years = {
        release: year for release, year in years.items() if year in range(1900, 2026)
    }
    held_out = {
        release: year for release, year in valid_years.items() if release % 5 == 0
    }
    median_year = median(year for release, year in valid_years.items() if release % 5)
    predicted = dict(predict_release_years(spark, sample).collect())

    assert set(predicted) == {*held_out, *(set(years) - set(valid_years))}
    assert set(predicted.values()) <= set(range(1900, 2026))
    baseline_mae = fmean(abs(year - median_year) for year in held_out.values())
    mae = fmean(abs(year - predicted[release]) for release, year in held_out.items())
    assert mae <= 0.75 * baseline_mae


def test_rating_predictions_beat_mean_baseline(spark, sample):
    ratings = dict(
        query_duckdb_rows(
            sample, "SELECT collection_instance_id, rating FROM collection_items"
        )
    )
    valid_ratings = {
        item: rating for item, rating in ratings.items() if rating in range(1, 6)
    }
    held_out = {item: rating for item, rating in valid_ratings.items() if item % 5 == 0}
    mean_rating = fmean(rating for item, rating in valid_ratings.items() if item % 5)
    predicted = dict(predict_ratings(spark, sample).collect())

    assert set(predicted) == {*held_out, *(set(ratings) - set(valid_ratings))}
    assert all(1 <= rating <= 5 for rating in predicted.values())
    baseline_rmse = (
        fmean((rating - mean_rating) ** 2 for rating in held_out.values()) ** 0.5
    )
    rmse = (
        fmean((rating - predicted[item]) ** 2 for item, rating in held_out.items())
        ** 0.5
    )
    assert rmse <= 0.9 * baseline_rmse


def test_recommendations_beat_popularity_baseline(spark, sample):
    holdings_query = (
        "SELECT folder_id, release_id FROM collection_items WHERE folder_id IS NOT NULL"
    )
    training = group_into_sets(
        query_duckdb_rows(
            sample, f"{holdings_query} AND collection_instance_id % 5 <> 0"
        )
    )
    held_out = group_into_sets(
        query_duckdb_rows(
            sample, f"{holdings_query} AND collection_instance_id % 5 = 0"
        )
    )
    popularity = Counter(
        release for releases in training.values() for release in releases
    )
    ranked_releases = sorted(
        popularity, key=lambda release: (-popularity[release], release)
    )
    eligible_folders = sorted(
        folder for folder, releases in training.items() if len(releases) >= 5
    )
    actual = rows(recommend_releases(spark, sample))

    assert [row[:2] for row in actual] == [
        (folder, n) for folder in eligible_folders for n in range(1, 11)
    ]
    for folder, _, release in actual:
        assert release in popularity and release not in training[folder]
    baseline_hits = sum(
        release in held_out[folder]
        for folder in eligible_folders
        for release in islice(
            (
                candidate
                for candidate in ranked_releases
                if candidate not in training[folder]
            ),
            10,
        )
    )
    assert (
        sum(release in held_out[folder] for folder, _, release in actual)
        >= 1.25 * baseline_hits
    )


def test_recommends_remaining_releases_when_folder_holds_nearly_all(
    spark, tmp_path, as_if_large
):
    holdings = [(1, n) for n in range(30)] + [(2, n) for n in range(4)]
    holdings += [(3, 30), (3, 31), (None, 32)]
    items = [(n, folder, release) for n, (folder, release) in enumerate(holdings)]
    location = write_tables(tmp_path, collection_items=items)
    actual = rows(recommend_releases(spark, location, hold_out_every=None))
    assert actual == [(1, 1, 30), (1, 2, 31)]


def test_within_cluster_variance_is_below_total_variance(spark, sample):
    query = """FROM collection_items JOIN release_genres USING (release_id)
               WHERE folder_id IS NOT NULL"""
    by_folder = query_duckdb(sample, query).to_pandas().groupby("folder_id")
    tagged_counts = by_folder.collection_instance_id.nunique()
    clusters_pdf = (
        cluster_folders(spark, sample).toArrow().to_pandas().set_index("folder_id")
    )

    assert (
        clusters_pdf.tagged_items.to_dict()
        == tagged_counts[tagged_counts >= 5].to_dict()
    )
    assert set(clusters_pdf.cluster_id) == set(range(8))
    genre_shares = by_folder.genre_name.value_counts(normalize=True)
    profiles = genre_shares.unstack(fill_value=0).loc[clusters_pdf.index]
    cluster_residuals = profiles - profiles.groupby(clusters_pdf.cluster_id).transform(
        "mean"
    )
    global_residuals = profiles - profiles.mean()
    assert (cluster_residuals**2).to_numpy().sum() <= 0.7 * (
        global_residuals**2
    ).to_numpy().sum()


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    holdings = [(1, 1)] * 5 + [(2, 1)] * 15 + [(3, 2)] * 5
    holdings += [(4, 1)] * 4 + [(4, 3)] + [(None, 1)] * 5
    location = write_tables(
        tmp_path,
        collection_items=[(n, *holding) for n, holding in enumerate(holdings)],
        release_genres=[(1, "Rock"), (1, " "), (2, "rock")],
    )
    first, second, third = rows(cluster_folders(spark, location))
    assert [row[:2] for row in (first, second, third)] == [(1, 5), (2, 15), (3, 5)]
    assert first[2] == second[2] != third[2]


def test_forecast_beats_prior_year_mean_baseline(spark, sample_data):
    location = str(sample_data / "sf0.1")
    query = f"""WITH {DATED_ITEMS} SELECT genre_name, date_trunc('month', added)::DATE
                FROM dated_items JOIN release_genres USING (release_id) WHERE added IS NOT NULL"""
    additions = query_duckdb_rows(location, query)
    actual = Counter(additions)
    prior_year_counts = Counter(
        genre for genre, month in additions if month.year == 2023
    )
    forecast = {row[:2]: row[2] for row in rows(forecast_acquisitions(spark, location))}

    genres = {genre for genre, month in actual if month.year < 2024}
    assert set(forecast) == {
        (genre, date(2024, n, 1)) for genre in genres for n in range(1, 13)
    }
    baseline_error = sum(
        abs(actual[genre, month] - prior_year_counts[genre] / 12)
        for genre, month in forecast
    )
    assert (
        sum(abs(actual[key] - n) for key, n in forecast.items()) <= 0.8 * baseline_error
    )


def test_forecast_follows_trend_clamps_at_zero_and_ignores_target_year_data(
    spark, tmp_path
):
    yearly_counts = {1: [2, 4, 6, 50], 2: [9, 1, 0, 0], 3: [0, 0, 0, 1]}
    additions = [
        (release, f"{2021 + year_offset}-01-15")
        for release, counts in yearly_counts.items()
        for year_offset, count in enumerate(counts)
        for _ in range(count)
    ]
    location = write_tables(
        tmp_path,
        collection_items=[
            (n, 1, *addition)
            for n, addition in enumerate([*additions, (1, "junk"), (1, None)])
        ],
        release_genres=[(1, "Rising"), (2, "Falling"), (3, "Unborn")],
    )
    totals = dict(
        forecast_acquisitions(spark, location).groupBy("genre_name").sum().collect()
    )
    assert totals == pytest.approx({"Rising": 8, "Falling": 0})


@pytest.fixture(scope="module")
def altered_held_out_rows(tmp_path_factory) -> str:
    """Write the edge-case tables with different ratings, years and genres on all held-out rows."""
    tables = generate_edge_case_rows()
    overrides = {"collection_items": (4, 2), "releases": (2, 1950)}
    for name, (column_index, value) in overrides.items():
        tables[name] = [
            (
                row
                if row[0] % 5
                else (*row[:column_index], value, *row[column_index + 1 :])
            )
            for row in tables[name]
        ]
    tables["release_genres"] = [
        (release, genre if release % 5 else f"Other {genre}")
        for release, genre in tables["release_genres"]
    ]
    return write_tables(tmp_path_factory.mktemp("altered"), **tables)


@pytest.mark.parametrize(
    "predict", [predict_genres, predict_release_years, predict_ratings]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_tables, altered_held_out_rows, as_if_large, predict
):
    predicted = dict(predict(spark, odd_tables).collect())
    assert predicted and None not in predicted.values()
    assert dict(predict(spark, altered_held_out_rows).collect()) == pytest.approx(
        predicted
    )


def test_held_out_items_do_not_leak_into_recommendations(spark, odd_tables, tmp_path):
    training_items = [
        row for row in generate_edge_case_rows()["collection_items"] if row[0] % 5
    ]
    training_location = write_tables(tmp_path, collection_items=training_items)
    actual = rows(recommend_releases(spark, odd_tables))
    assert actual and actual == rows(recommend_releases(spark, training_location))


@pytest.mark.parametrize(
    "predict", [predict_genres, predict_release_years, predict_ratings]
)
def test_predictions_are_null_without_training_rows(spark, tmp_path, predict):
    location = write_tables(
        tmp_path,
        collection_items=[(5, 1, 5, None, 4)],
        releases=[(5, "Held out", 1999)],
        release_genres=[(5, "Rock"), (6, "Not stored")],
    )
    assert rows(predict(spark, location)) == [(5, None)]


def test_artists_resolve_to_one_performer_only_if_names_and_careers_match(
    spark, tmp_path
):
    careers = [
        (1, "The Marlowe Quintet", "", "Jazz", 1960, None),
        (1, "The Marlowe Quintet", "", "Jazz", 1962, None),
        (2, "marlow quintet", "", "Jazz", 1965, 9),
        (3, "Stage Name", "Marlow Quintet", "Pop", 2010, 9),
        (4, "Marlowe Quintet", "", "Jazz", 2015, None),
        (5, "Marlowe Quintet", "", "Metal", 1961, None),
        (6, "Marlowe Quintet (2)", "", "Jazz", 1961, None),
        (7, None, "", "Jazz", 1961, 9),
        (8, "", "", "Jazz", 1961, 9),
        (10, "Vera Lund", "", "Folk", 1975, 11),
        (11, "Vera Lund", "", "Folk", 1975, None),
    ]
    tables = defaultdict(set)
    for release, (artist, name, name_variation, genre, year, partner) in enumerate(
        careers
    ):
        tables["artists"].add((artist, name))
        tables["releases"].add((release, "", year))
        tables["release_genres"].add((release, genre))
        tables["release_artists"].add((release, artist, "", "", name_variation))
        if partner:
            tables["release_artists"].add((release, partner, "", "", ""))
    resolved_df = resolve_artists(spark, write_tables(tmp_path, **tables))
    assert rows(
        resolved_df, "artist_id", "performer_id", "performer_size", "evidence"
    ) == [
        (1, 1, 3, "scene"),
        (2, 1, 3, "partner,scene"),
        (3, 1, 3, "partner"),
        *((artist, artist, 1, None) for artist in (4, 5, 6, 7, 8, 10, 11)),
    ]


def resolve_performer_groups(
    spark, folder, names, artists_per_release
) -> set[frozenset[str]]:
    """Return the artist names grouped by the performer they resolve to."""
    credits = [
        (n, artist_id, "", "", "")
        for n, artist_ids in enumerate(artists_per_release)
        for artist_id in artist_ids
    ]
    location = write_tables(
        folder, artists=list(names.items()), release_artists=credits
    )
    names_by_performer = group_into_sets(
        rows(resolve_artists(spark, location), "performer_id", "name")
    )
    return set(map(frozenset, names_by_performer.values()))


@pytest.mark.parametrize("partner", [1, 50, 99])
def test_shared_partner_is_match_evidence_regardless_of_id(spark, tmp_path, partner):
    names = {40: "Vera Lund", 60: "Lund, Vera"}
    artists_per_release = [[2, 40, partner, 90], [3, 60, partner, 91]]
    assert resolve_performer_groups(spark, tmp_path, names, artists_per_release) == {
        frozenset(names.values())
    }


@pytest.mark.parametrize("releases", [24, 25, 400])
def test_artist_with_many_releases_still_matches_alias(spark, tmp_path, releases):
    names = {1: "Vera Lund", 2: "Lund, Vera"}
    artists_per_release = [[1, 9], [2, 9], *([1, 100 + n] for n in range(releases - 1))]
    assert resolve_performer_groups(spark, tmp_path, names, artists_per_release) == {
        frozenset(names.values())
    }


def test_high_degree_partner_is_not_match_evidence(spark, tmp_path):
    artists_per_release = [[artist, 9] for artist in (1, 2, *range(100, 500))]
    assert (
        len(
            resolve_performer_groups(
                spark, tmp_path, {1: "Vera Lund", 2: "Lund, Vera"}, artists_per_release
            )
        )
        == 2
    )


def test_artist_resolution_meets_precision_and_recall_on_curated_labels(
    spark, sample_data
):
    location = sample_data / "sf0.1"
    performer_by_artist = dict(
        rows(resolve_artists(spark, str(location)), "artist_id", "performer_id")
    )
    reviews_query = f"SELECT artist_a, artist_b, same_performer FROM '{location}/artist_reviews.parquet'"
    confusion_matrix = Counter(
        (same_performer, performer_by_artist[a] == performer_by_artist[b])
        for a, b, same_performer in query_duckdb_rows(location, reviews_query)
        if a != b and a in performer_by_artist and b in performer_by_artist
    )
    assert confusion_matrix[True, True] >= 3 * confusion_matrix[False, True]
    assert confusion_matrix[True, True] >= 2 * confusion_matrix[True, False]


def test_rare_genres_still_separate_clusters(spark, tmp_path):
    common_genres = [
        (release, f"Common {n}") for n in range(292) for release in (100, 101)
    ]
    items = [
        (folder * 5 + copy, folder, folder % 8)
        for folder in range(800)
        for copy in range(5)
    ]
    genres = common_genres + [(release, f"Rare {release}") for release in range(8)]
    location = write_tables(tmp_path, collection_items=items, release_genres=genres)
    actual = rows(cluster_folders(spark, location))
    labels_by_cluster = group_into_sets(
        (cluster, folder % 8) for folder, _, cluster in actual
    )
    assert sorted(map(sorted, labels_by_cluster.values())) == [
        [label] for label in range(8)
    ]


def test_forecast_weights_oldest_year_correctly(spark, tmp_path):
    items = [
        (n, 1, 1, f"{year}-01-15") for n, year in enumerate([*range(2014, 2024)] * 12)
    ]
    items += [(-n, 1, 1, "2014-01-15") for n in range(1, 11)]
    location = write_tables(
        tmp_path, collection_items=items, release_genres=[(1, "Jazz")]
    )
    # In an unweighted linear fit over ten years, the oldest year's coefficient in the forecast is -1/5.
    (total,) = (
        forecast_acquisitions(spark, location, trend_decay=1).groupBy().sum().first()
    )
    assert total == pytest.approx(12 - 10 / 5)
