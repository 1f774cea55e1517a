"""Hand-computed test cases for the feature and label window boundaries."""

from datetime import date, datetime

import pytest

from lapsewatch.functions.dates import as_date, period_ends, add_days
from lapsewatch.operators import features, labels
from lapsewatch.operators.point_in_time import build_point_in_time_features
from lapsewatch.operators.timeline import filter_by_date
from lapsewatch.sources.schemas import HOTELS, REVIEWS, USERS
from lapsewatch.sources.tables import Sources, read_sources
from tests.support import assert_same_rows, make_df

REF_DATE = date(2024, 12, 31)
OFFSETS_BY_USER = {
    "edges": (-366, -365, -181, -180, -91, -90, -1),
    "on_the_day": (-1, 0),
    "last_day": (-1, 365),
    "too_late": (-1, 366),
    "unregistered": (-1,),
}


def make_review(user_id, offset, **fields):
    day = add_days(REF_DATE, offset).isoformat()
    return {
        "review_id": f"{user_id}{offset}",
        "review_date": day,
        "user_id": user_id,
        "hotel_id": "h1",
        **fields,
    }


def collect_by_user(df):
    return {row.user_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def sources(spark):
    reviews = [
        make_review(user, offset)
        for user, offsets in OFFSETS_BY_USER.items()
        for offset in offsets
    ]
    reviews += [
        make_review("elsewhere", -1, hotel_id="unlisted"),
        make_review("tied", -5, review_id="r10", hotel_id="h1"),
        make_review("tied", -5, review_id="r9", hotel_id="h2"),
        make_review("wordless", -1, review_text="Before"),
        make_review("wordless", 10),
    ]
    hotels = [
        {"hotel_id": "h1", "hotel_name": "One"},
        {"hotel_id": "h2", "hotel_name": "Two"},
    ]
    registered_ids = {record["user_id"] for record in reviews} - {"unregistered"} | {
        "silent"
    }
    users = [{"user_id": user_id} for user_id in registered_ids]
    return Sources(
        make_df(spark, REVIEWS, reviews),
        make_df(spark, HOTELS, hotels),
        make_df(spark, USERS, users),
    )


def test_single_review_produces_complete_labelled_row(spark):
    scores = {
        "score_overall": 9.0,
        "score_cleanliness": 8.0,
        "score_comfort": 7.0,
        "score_facilities": 6.5,
    }
    hotel = {"hotel_name": "Inn", "city": "Alba", "country": "North"}
    profile = {"user_gender": "F", "age_group": "25-34", "traveller_type": "Solo"}
    tables = Sources(
        make_df(spark, REVIEWS, [make_review("u", -5, review_text="Fine", **scores)]),
        make_df(
            spark,
            HOTELS,
            [
                {
                    "hotel_id": "h1",
                    **hotel,
                    "star_rating": 4.0,
                    "value_for_money_base": 8.0,
                }
            ],
        ),
        make_df(spark, USERS, [{"user_id": "u", **profile}]),
    )
    features_df = features.feature_book(tables, [REF_DATE])
    expected = (
        REF_DATE,
        add_days(REF_DATE, -5),
        "u-5",
        "u",
        *hotel.values(),
        5.0,
        1,
        1,
        1,
        1,
        *scores.values(),
    )
    expected += (1, 1, 4.0, 8.0, 5.0, *profile.values())
    assert labels.build_follow_up_table(
        features_df, tables.reviews, [REF_DATE]
    ).collect() == [(*expected, None, 1)]
    assert labels.build_leak_free_table(
        features_df, tables.reviews, [REF_DATE]
    ).collect() == [(*expected, "Fine", 1)]


def test_lookback_window_covers_365_days_and_excludes_snapshot_date(sources):
    by_user = collect_by_user(features.feature_book(sources, [REF_DATE]))
    edges = by_user["edges"]
    assert (
        edges.n_reviews,
        edges.n_reviews_90d,
        edges.n_reviews_180d,
        edges.n_reviews_365d,
    ) == (6, 2, 4, 6)
    assert (edges.recency_days, edges.tenure_days) == (1, 365)
    assert (by_user["on_the_day"].n_reviews, by_user["on_the_day"].recency_days) == (
        1,
        1,
    )
    assert not {"silent", "elsewhere", "unregistered"} & by_user.keys()


def test_snapshot_date_falls_in_either_feature_or_label_window(sources):
    follow_up = collect_by_user(
        labels.build_follow_up_table(
            features.feature_book(sources, [REF_DATE]), sources.reviews, [REF_DATE]
        )
    )
    cohort = collect_by_user(labels.build_labelled_cohort(sources, REF_DATE))
    assert {user for user, row in follow_up.items() if not row.churn} == {
        "on_the_day",
        "last_day",
        "wordless",
    }
    assert {user for user, row in cohort.items() if not row.churn} == {
        "last_day",
        "wordless",
    }
    assert (cohort["on_the_day"].n_reviews, cohort["on_the_day"].recency_days) == (2, 0)


def test_review_ids_break_ties_by_code_point(sources):
    assert (
        collect_by_user(features.feature_book(sources, [REF_DATE]))["tied"].hotel_name
        == "Two"
    )
    assert (
        collect_by_user(
            features.compute_satisfaction(sources.reviews, sources.hotels, REF_DATE)
        )["tied"].hotel_name
        == "One"
    )


def test_lifetime_features_include_users_excluded_from_feature_book(sources):
    assert {"elsewhere", "unregistered"} <= collect_by_user(
        features.compute_recency(sources.reviews, REF_DATE)
    ).keys()
    counts = collect_by_user(
        features.compute_frequency(sources.reviews, sources.users, REF_DATE)
    )
    assert (counts["edges"].n_reviews, counts[None].n_reviews) == (7, 1)


def test_hotel_expires_from_point_in_time_window_after_365_days(spark):
    visits = [(0, "a"), (1, "b"), (365, "c"), (366, "c"), (367, None), (1000, "a")]
    reviews = make_df(
        spark,
        REVIEWS,
        [make_review("u", offset, hotel_id=hotel) for offset, hotel in visits],
    )
    rows = (
        build_point_in_time_features(reviews, add_days(REF_DATE, 1100))
        .orderBy("as_of")
        .collect()
    )
    assert [row.n_hotels for row in rows] == [0, 1, 2, 2, 1, 0]
    assert [row.churn for row in rows] == [0, 0, 0, 0, 1, None]


def test_snapshot_is_independent_of_future_reviews_other_snapshots_and_date_type(
    spark, awkward_dir
):
    sources = read_sources(spark, awkward_dir)
    all_snapshots = features.feature_book(
        sources, period_ends("2024-01-01", "2025-12-31", 3)
    )
    typed_history = sources._replace(
        reviews=filter_by_date(sources.reviews, last=add_days(REF_DATE, -1))
    )
    assert_same_rows(
        features.feature_book(typed_history, [REF_DATE]),
        all_snapshots.filter(f"ref_date = '{REF_DATE}'"),
    )


def test_empty_date_list_returns_no_rows(sources):
    assert (
        labels.build_leak_free_table(
            features.feature_book(sources, []), sources.reviews, []
        ).count()
        == 0
    )


def test_observed_dates_require_complete_label_window():
    assert labels.get_observed_dates(["2025-12-31", "2026-01-01"], "2026-12-31") == [
        date(2025, 12, 31)
    ]


def test_period_ends_align_to_calendar_month_ends():
    assert period_ends("2024-01-31", "2024-03-30", 1) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert period_ends("2023-12-31", "2024-12-30", 6) == [
        date(2023, 12, 31),
        date(2024, 6, 30),
    ]


@pytest.mark.parametrize(
    "value",
    [
        "20241231",
        "2024-1-1",
        "2023-02-30",
        "2024-12-31\n",
        datetime(2024, 1, 1),
        7,
        None,
    ],
)
def test_as_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        as_date(value)
