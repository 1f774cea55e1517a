"""Small synthetic input tables for edge-case tests.

They contain nulls, NaN, ties, duplicates and dates on both sides of every window boundary. Each table
is skewed, with one hot key or duplicate group holding about a third of the rows.
"""

import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from lapsewatch.columns import (
    CATEGORICAL_INPUTS,
    MEAN_RATINGS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    HOTEL_COLUMNS,
    PROFILE_COLUMNS,
    RATINGS,
)
from tests.support import write_inputs

LEXICON = [
    {"token": token, "kind": kind, "valence": valence}
    for kind, entries in {
        "word": {
            "good": 1.9,
            "great": 3.1,
            "bad": -2.5,
            "dirty": -1.9,
            "meh": -0.1,
            "ótimo": 2.7,
            "10/10": 2.0,
        },
        "booster": {"very": 0.293, "so": 0.293, "barely": -0.293},
        "negator": {"not": -0.74, "never": -0.74, "isn't": -0.74},
    }.items()
    for token, valence in entries.items()
]
USER_IDS = [
    None,
    "",
    "u7",
    "U7",
    "u7 ",
    "�",
    "\U0001f642",
    *(f"g{i}" for i in range(70)),
]
HOTEL_IDS = [None, "", "h2", "H2", "h3", "h4", "h5", "h6"]
CATEGORIES = {
    "hotel_name": [
        None,
        "",
        "Inn",
        "inn",
        "Inn ",
        'O\'Hara "Lodge" \\',
        "a=b",
        "Ñu",
        "�",
        "\U0001f642",
    ],
    "city": [None, "", "Alba", "Brea", "Cova"],
    "country": [None, "North", "South"],
    "user_gender": [None, "F", "M"],
    "age_group": [None, "", "18-24", "55+"],
    "traveller_type": [None, "Solo", "solo", "Couple"],
}
BAD_DATES = [
    *(
        None,
        "",
        "n/a",
        "2023-02-30",
        "2025-13-01",
        "2025-6-1",
        "0000-01-01",
        "01/06/2025",
        "+2025-6-01",
    ),
    *(
        "2025-06-01\n",
        " 2025-06-01",
        "2025-06-1 ",
        "2025-06-1T",
        "2025-06-01 09:30:00",
        "２０２５-06-01",
    ),
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1970-01-01",
    "2024-02-29",
    "2099-12-31",
    "9999-12-31",
]
WINDOW_EDGES = (
    -366,
    -365,
    -364,
    -181,
    -180,
    -91,
    -90,
    -1,
    0,
    1,
    90,
    91,
    180,
    181,
    364,
    365,
    366,
)
WORDS = [entry["token"] for entry in LEXICON] + [
    "but",
    "room",
    "the",
    "a",
    "I",
    "–",
    "\U0001f642",
    "bad/good",
    "8",
]
SEPARATORS = [" "] * 8 + ["  ", "\t", "\r\n", "\xa0", "\x85", " ", "　", "\x1c", "​"]


def random_text(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " \xa0\n", "?!"])
    parts = []
    for _ in range(rng.randint(1, 9)):
        word = rng.choice([str, str, str.upper, str.title])(rng.choice(WORDS))
        suffix = rng.choice(["", "", "", ",", "...", "!", "!!!", "?", "??", '")'])
        parts += [rng.choice(["", "", "", '("']), word, suffix, rng.choice(SEPARATORS)]
    return rng.choice([str] * 9 + [str.upper])("".join(parts))


def _random_rating(rng: Random) -> float | None:
    return rng.choice(
        [
            None,
            math.nan,
            3.0,
            0.0,
            -1.0,
            2.5,
            *(rng.randint(10, 100) / 10 for _ in range(8)),
        ]
    )


def _skewed_choice(rng: Random, hot_key: str, other_keys: list):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_categories(rng: Random, columns) -> dict:
    return {name: rng.choice(CATEGORIES[name]) for name in columns}


def _random_review(rng: Random) -> dict:
    ref_date = date(rng.randint(2020, 2026), *rng.choice([(12, 31), (12, 31), (6, 30)]))
    review_date = ref_date + timedelta(days=rng.choice(WINDOW_EDGES))
    midnight = datetime(
        review_date.year, review_date.month, review_date.day, tzinfo=timezone.utc
    )
    loaded_at = midnight + timedelta(
        days=rng.choice([1, 1, 2, 366, 500]), microseconds=rng.choice([-1, 0])
    )
    return {
        "review_id": rng.choice([None, *(f"r{rng.randint(1, 120)}" for _ in range(7))]),
        "review_date": rng.choice(
            [
                *[review_date.isoformat()] * 12,
                rng.choice(BAD_DATES),
                rng.choice(EDGE_CASE_DATES),
            ]
        ),
        "user_id": _skewed_choice(rng, "agency", USER_IDS),
        "hotel_id": _skewed_choice(rng, "h1", [*HOTEL_IDS, "unlisted"]),
        **{name: _random_rating(rng) for name in RATINGS},
        "review_text": random_text(rng),
        "loaded_at": rng.choice([None, *[loaded_at] * 9]),
    }


def _random_export_record(rng: Random) -> str | None:
    def random_csv_field(values: list) -> str:
        value = rng.choice(values) or ""
        must_quote = any(char in value for char in ',"\r\n')
        quoted = rng.random() < (0.9 if must_quote else 0.2)
        return '"' + value.replace('"', '""') + '"' if quoted else value

    scores = ["", "7", "8.5", "-1", "007.50"] * 8 + [
        ".5",
        "5.",
        "1e3",
        "NaN",
        " 7",
        "+7",
        "٧",
        "7\n",
    ]
    fields = [
        random_csv_field(["r1"] * 8 + ["", "review_id"]),
        random_csv_field(["2026-03-01"] * 40 + BAD_DATES + EDGE_CASE_DATES),
        random_csv_field(USER_IDS),
        random_csv_field(HOTEL_IDS),
        *(random_csv_field(scores) for _ in RATINGS),
        random_csv_field(
            [random_text(rng), '"', '""', "a,b", "\\", "ends\n", 'said "hi", ' * 2000]
        ),
    ]
    malformed_records = [
        None,
        "",
        ",".join(fields[:-1]),
        ",".join([*fields, ""]),
        '"open,' + ",".join(fields[1:]),
    ]
    return rng.choice([",".join(fields)] * 30 + malformed_records)


def _random_panel_features(rng: Random) -> dict:
    n_reviews = rng.choice([1, 1, 1, 2, 2, 3, 5, 40])
    return {
        **_random_categories(rng, (*HOTEL_COLUMNS, *PROFILE_COLUMNS)),
        **{name: _random_rating(rng) for name in MEAN_RATINGS},
        "recency_days": float(rng.randint(1, 365)),
        "n_reviews": rng.choice([None, *[n_reviews] * 9]),
        "n_reviews_90d": rng.randint(0, n_reviews),
        "n_reviews_180d": rng.randint(0, n_reviews),
        "n_reviews_365d": n_reviews,
        "n_hotels": -n_reviews,
        "n_cities": 1,
        "avg_stars": rng.choice([None, math.nan]),
        rng.choice(["avg_value_for_money", "tenure_days"]): _random_rating(rng),
        "review_text": random_text(rng),
    }


def random_panel(rng: Random) -> list[dict]:
    duplicate_features = _random_panel_features(rng)
    rows = []
    for year in range(2021, 2026):
        for user_id in rng.sample(USER_IDS[1:], 60):
            features = dict(
                duplicate_features
                if rng.random() < 1 / 3
                else _random_panel_features(rng)
            )
            if year == 2025 and rng.random() < 0.2:
                features |= {"hotel_name": "Just opened", "avg_overall": 99.0}
            label = int(rng.random() < (0.4 if features["n_reviews"] == 1 else 0.15))
            rows.append(
                {
                    **features,
                    "ref_date": date(year, 12, 31),
                    "user_id": user_id,
                    "churn": label,
                }
            )
    row_ids = rng.sample(range(-50, 5000), len(rows) - 1) + [2**63 - 1]
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, row_ids)]


def _model(rng: Random, version: int, depth: int) -> dict:
    nodes = []
    unused_ids = rng.sample(range(1, 500), 70)

    def build_subtree(node_id: int, remaining_depth: int) -> int:
        node = {
            "node_id": node_id,
            "score": rng.choice([0.0, 0.5, 1.0, *[round(rng.random(), 5)] * 5]),
        }
        if remaining_depth and (node_id == 0 or rng.random() < 0.85):
            feature = rng.choice(MODEL_INPUTS)
            category = (
                rng.choice(CATEGORIES[feature][1:])
                if feature in CATEGORICAL_INPUTS
                else None
            )
            node |= {
                "feature": feature,
                "category": category,
                "threshold": rng.choice([0.0, 0.25, 0.5, 0.5, 1.0]),
            }
            node |= {
                side: build_subtree(unused_ids.pop(), remaining_depth - 1)
                for side in ("left_node", "right_node")
            }
        nodes.append(node)
        return node_id

    build_subtree(0, depth)
    bounds = [(0.0, 1.0), (1.0, 9.0), (3.0, 3.0), (-1.0, 10.0)]
    inputs = [
        {
            "feature": name,
            "median": rng.choice([0.3, 7.0]),
            **dict(zip(("low", "high"), rng.choice(bounds))),
        }
        for name in rng.sample(NUMERIC_INPUTS, len(NUMERIC_INPUTS))
    ]
    registered_at = datetime(2026, 1, 1, tzinfo=timezone.utc) - timedelta(days=version)
    return {
        "model_version": str(version),
        "registered_at": registered_at,
        "inputs": inputs,
        "nodes": nodes,
    }


def _random_predictions(rng: Random) -> list[dict]:
    score_samplers = {
        "smooth": rng.random,
        "Smooth": lambda: rng.choice([0.0, 0.25, 0.5, 1.0]),
        "": lambda: 0.5,
        "crowded": lambda: rng.choice([rng.random() * 1e-12, 1 - rng.random() * 1e-12]),
        "no churners": rng.random,
    }
    rows = []
    for _ in range(900):
        run_name = _skewed_choice(rng, "smooth", list(score_samplers))
        score = score_samplers[run_name]()
        label = int(run_name != "no churners" and rng.random() < 0.1 + 0.5 * score)
        split_name = rng.choice(
            ["test", "oot"] if run_name == "crowded" else ["train", "test", "oot"]
        )
        score = rng.choice([None, math.nan, *[score] * 20])
        label = rng.choice([None, *[label] * 20])
        rows.append(
            {
                "run_name": run_name,
                "split_name": split_name,
                "score": score,
                "churn": label,
            }
        )
    return rows + rows[:50]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    reviews = [_random_review(rng) for _ in range(900)]
    reviews[0]["review_text"] = "very good but BAD! " * 1000
    return write_inputs(
        output_dir,
        reviews=reviews + rng.choices(reviews, k=100),
        users=[
            {
                "user_id": _skewed_choice(rng, "agency", USER_IDS),
                **_random_categories(rng, PROFILE_COLUMNS),
            }
            for _ in range(220)
        ],
        hotels=[
            {
                "hotel_id": _skewed_choice(rng, "h1", HOTEL_IDS),
                **_random_categories(rng, HOTEL_COLUMNS),
            }
            | {
                "star_rating": _random_rating(rng),
                "value_for_money_base": _random_rating(rng),
            }
            for _ in range(24)
        ],
        review_exports=[
            {
                "record_id": record_id,
                "file_name": rng.choice(["a.csv", "", "b/ç.csv"]),
                "record_text": text,
            }
            for record_id, text in enumerate(
                _random_export_record(rng) for _ in range(400)
            )
        ],
        sentiment_lexicon=LEXICON,
        guest_panel=random_panel(rng),
        model_registry=[
            _model(rng, version, depth)
            for version, depth in ((9, 3), (10, 5), (1, 0), (2, 1))
        ],
        prediction_log=_random_predictions(rng),
    )
