"""A small e-commerce test dataset. All rows, including the malformed lines, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.inputs import INPUT_SCHEMAS, input_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

EXTREME_IDS = [-(2**63), -7, 0, 2**32 + 1, 2**63 - 1]
USERS = EXTREME_IDS + list(range(1, 90))
PRODUCTS = EXTREME_IDS + list(range(1, 60))
NEW_USERS = [501, 502, 503]
NEW_PRODUCTS = [901, 902, 903, 904]
HOT_USER, HOT_PRODUCT = 1, 2

FEED_START = datetime(2025, 1, 1, tzinfo=UTC)
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1706745599,
    1706745600,
    1706745600000,
    253402300799,
    253402300800,
    2**63 - 1,
    -(2**63),
]
WORDS = [
    "Mouse",
    "mouse",
    "wireless",
    "travel",
    "书",
    "小说",
    "ЧАЙ",
    "café",
    "🙂",
    "no\u00a0break",
    "two words",
    "a\tb",
]
EDGE_CASE_TAGS = [
    None,
    "",
    "|",
    " \t|",
    "|lead",
    "trail||",
    "in||ner",
    "twice|TWICE",
    "alone",
]
CATEGORIES = [
    None,
    "",
    "books",
    " books |Books",
    "tea|books|tea",
    "|\ttea|",
    "\u00a0tea",
]

EDGE_CASE_RATING_LINES = [
    "user,product,score,seconds",
    "",
    " \t",
    "1,2,3",
    "1;2;3;4",
    ",,,",
    '"1",2,3,4',
    "1,7.0,3,4",
    "9223372036854775808,2,3,4",
    "-9223372036854775808,+2,.5,0004",
    " 1 ,\t2,4.5e0 ,5\r",
    "1,2,4.,5,extra,fields",
    "1,2,NaN,4",
    "1,2,1e999,4",
    "1,2,4d,4",
    "1,2,0x1p2,4",
    "1,2,.,4",
    "1,2,3,",
    "1,2,3,2024-01-01",
    "١,2,3,4",
    "1\x7f,2,3,4",
    "1,2,3,4\r5",
]
EDGE_CASE_PRODUCT_LINES = [
    "id^title^numbers^code^url^categories^tags",
    "",
    "1^six^a^b^c^d",
    "7.0^a^b^c^d^e^f",
    "1\ta\tb\tc\td\te\tf",
    "700^^^^^^",
    ' +701 ^ "Tea ""House"" Tales", \\n ^1,2^X^\tu^\u3000wide^a|b^eighth^ninth',
    "702^a^caret^1^X^u^c^t",
    "703^lone\rreturn 🙂^1^X^u^c^t",
]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in (column.split() for column in schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def _generate_rating(
    rng: random.Random,
    user_id: int,
    product_id: int,
    start_time: int,
    span_seconds: int,
) -> tuple:
    score = (
        rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.12 else rng.randint(2, 10) / 2
    )
    rated_at = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.12
        else start_time + rng.randrange(0, span_seconds, 1800)
    )
    return user_id, product_id, score, rated_at


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (user_id, rng.choice(PRODUCTS[:-4]))
        for user_id in USERS
        for _ in range(rng.randint(1, 7))
    ]
    pairs += [(HOT_USER, rng.choice(PRODUCTS[:-2])) for _ in range(250)]
    pairs += [(3, product_id) for product_id in PRODUCTS[10:45]] + [
        (4, product_id) for product_id in PRODUCTS[:15]
    ]
    pairs += [(user_id, HOT_PRODUCT) for user_id in USERS[:80]]
    rows = [_generate_rating(rng, *pair, 1_700_000_000, 10_000_000) for pair in pairs]
    isolated_ratings = [
        (300, 800, 2.0, 5),
        (301, 801, None, None),
        *[(302, 802, 1.0, 1), (302, 803, 5.0, 1)] * 2,
    ]
    return rows + [(5, 5, 4.0, 1_700_000_000)] * 60 + isolated_ratings


def _generate_product(rng: random.Random, product_id: int) -> tuple:
    random_tags = "|".join(
        rng.choices(WORDS, k=rng.randint(1, 4))
        + ["good", f"own{product_id // 2}"][rng.randint(0, 1) :]
    )
    tags = rng.choices(
        [random_tags, "good|mouse|wired", rng.choice(EDGE_CASE_TAGS)], [4, 3, 2]
    )[0]
    name = rng.choice([None, "", ' "quoted", \\ \n\u2028 🙂 ', f"name {product_id}"])
    return product_id, name, rng.choice(CATEGORIES), rng.choice([None, "", "u"]), tags


def _generate_vectors(
    rng: random.Random, ids: list[int], centroids: list[list[float]]
) -> list[tuple]:
    vectors = [
        [round(x + rng.gauss(0, 0.25), 2) for x in rng.choice(centroids)] for _ in ids
    ]
    invalid = [
        [],
        vectors[0][:49],
        vectors[0] + [1.0],
        *([value] + vectors[0][1:] for value in (math.nan, math.inf, None)),
    ]
    edge_cases = [[0.0] * 50, [-x for x in vectors[0]], [3 * x for x in vectors[0]]] + [
        vectors[1]
    ] * (len(ids) // 3)
    vectors[10 : 10 + len(invalid + edge_cases)] = invalid + edge_cases
    return list(zip(ids, vectors))


def _generate_feed_events(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    user_ids = USERS[:40] + NEW_USERS + [HOT_USER] * 20
    product_ids = PRODUCTS + NEW_PRODUCTS + [HOT_PRODUCT] * 30
    rows = [
        _generate_rating(
            rng, rng.choice(user_ids), rng.choice(product_ids), 1_735_689_600, 30_000
        )
        for _ in range(300)
    ]
    rows += [
        (user_id, product_id, 3.0, rated_at)
        for user_id, product_id, _, rated_at in rng.sample(ratings, 20)
    ]
    events = [
        (event_id, *row, FEED_START + timedelta(hours=rng.randrange(60)))
        for event_id, row in enumerate(rows)
    ]
    return events + rng.choices(events, k=30) + [events[0]] * 40


def _generate_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(70):
        product_id = rng.choice(PRODUCTS[:20] + NEW_PRODUCTS * 2 + [HOT_PRODUCT] * 12)
        is_deleted = rng.random() < 0.3
        record = (
            (product_id, None, None, None, None)
            if is_deleted
            else _generate_product(rng, product_id)
        )
        changes.append(
            (
                change_id,
                is_deleted,
                *record,
                FEED_START + timedelta(seconds=rng.randrange(4)),
            )
        )
    return changes + rng.choices(changes, k=10)


def _add_line_metadata(lines: list[str]) -> list[tuple]:
    return [
        (line_number, f"file-{line_number % 2}", line)
        for line_number, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with hot keys, many duplicates, extreme IDs, nulls, non-finite numbers and malformed lines."""
    rng = random.Random(seed)
    ratings = _generate_ratings(rng)
    products = [
        _generate_product(rng, product_id)
        for product_id in PRODUCTS[:30] + PRODUCTS[33:] + PRODUCTS[20:28]
    ]
    products += [products[25]] * 20
    centroids = [[rng.gauss(0, 0.3) for _ in range(50)] for _ in range(4)]
    updated_products = products[4:66] + [
        _generate_product(rng, product_id) for product_id in PRODUCTS[40:50]
    ]
    product_lines = [
        "^".join(
            [
                str(product_id),
                (name or "").replace("\n", ""),
                "1",
                "X",
                url or "",
                categories or "",
                tags or "",
            ]
        )
        for product_id, name, categories, url, tags in updated_products
    ]
    return {
        "ratings": ratings,
        "products": products,
        "rating_lines": _add_line_metadata(
            [",".join(map(str, row)) for row in ratings] + EDGE_CASE_RATING_LINES * 2
        ),
        "product_lines": _add_line_metadata(
            product_lines + EDGE_CASE_PRODUCT_LINES * 2
        ),
        "rating_feed": _generate_feed_events(rng, ratings),
        "product_changes": _generate_changes(rng),
        "user_vectors": _generate_vectors(
            rng, USERS[:35] + USERS[45:] + [777], centroids
        ),
        "product_vectors": _generate_vectors(
            rng, PRODUCTS[:55] + PRODUCTS[60:] + [888], centroids
        ),
    }
