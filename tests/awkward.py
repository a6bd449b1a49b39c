"""Small test tables covering edge cases. All data, including malformed records, is synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import INF, NAN

MISSING_VALUES = (None, NAN, INF, -INF)
IDS = (-(2**63), -7, 0, *range(1, 400), 2**63 - 1)
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

ADDRESSES = (
    None,
    "",
    " ",
    "null",
    "NaN",
    '""',
    '"',
    "\\",
    "\n",
    "\r",
    "#1 Hash Lane",
    '  "Rose House", 1 Main St\nTown, XX  ',
    "2 Side St\r\nTown\r\n",
    'ends in a backslash and quote \\"',
    "﻿3 Straße é 🏠\t ",
    'long ", \n' * 3_000,
)

RECORDS = (
    "",
    ",,,,,,",
    '"","","","","","",""',
    "1,2,3,4,5,6",
    "1,2,3,4,5,6,a,b",
    "1,2,3,4,5,6,a,",
    '1,2,3,4,5,6,"open',
    '1,2,3,4,5,6,"open""',
    '1,2,3,4,5,6,"closed" late',
    '1,2,3,4,5,6, "opened late"',
    '1,2,3,4,5,6,in"side',
    "1,2,3,4,5,6,bare\nbreak",
    '1,2,3,4,5,6,"back\\"',
    '1,2,3,4,5,6,"a\r\nb, ""c"" "',
    '1,2,3,4,5,6,""""',
    '1,2,3,4,5,6," n/A "',
    '1,2,3,4,5,6,"null\n"',
    '1,2,3,4,5,6,"' + '""x' * 20_000 + '"',
    " +1 ,-2.,.5,1e3,1E-3,-0, spaced ",
    "NA, n/a ,nan,NULL,,  ,Straße 🏠",
    "1e999,2,3,4,5,6,a",
    "inf,2,3,4,5,6,a",
    "1d,2,3,4,5,6,a",
    "0x10,2,3,4,5,6,a",
    "1_000,2,3,4,5,6,a",
    "١,2,3,4,5,6,a",
    "\t1,2,3,4,5,6,a",
    '"1\n",2,3,4,5,6,a',
    '"1,5",2,3,4,5,"$6",a',
    ".,+,e5,1e,1 2,--1,a",
    "9223372036854775807,9223372036854775808,-9223372036854775808,+007, 5 ,6.0,7",
)


def tables() -> dict[str, list[tuple]]:
    rng = Random(1)
    houses = [(house_id, *_make_sale(rng)) for house_id in IDS]
    return {
        "flowers": [_make_flower(rng, flower_id) for flower_id in IDS],
        "flower_feed": _add_duplicates(
            rng, [_make_reading(rng, reading_id) for reading_id in IDS]
        ),
        "flower_guesses": _add_duplicates(
            rng, [_make_guess(rng, n) for n in range(1_500)]
        ),
        "houses": houses,
        "house_records": _make_csv_records(rng),
        "house_changes": _add_duplicates(
            rng, [_make_change(rng, n) for n in range(400)]
        ),
        "price_estimates": _add_duplicates(
            rng,
            [_make_estimate(rng, estimate_id, houses) for estimate_id in range(2_500)],
        ),
        "embeddings": [
            (embedding_id, _make_embedding(rng)) for embedding_id in range(120)
        ],
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, repeat one hot row to about a third of the output, and shuffle."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_skewed_id(rng: Random) -> int:
    return _maybe_edge_case(rng, rng.choice((*IDS, 9_999)), 1, chance=1 / 3)


def _random_timestamp(rng: Random) -> datetime | None:
    midnight = BASE_TIMESTAMP + timedelta(days=rng.choice((0, 1, 31, 60, 91)))
    timestamp = midnight - rng.randrange(2) * ONE_MICROSECOND
    return _maybe_edge_case(
        rng, timestamp, None, datetime(1970, 1, 1, tzinfo=UTC) - ONE_MICROSECOND
    )


def _random_flower_sample(rng: Random) -> tuple[list, int | None]:
    species = rng.randrange(3)
    means = (
        5 + 0.8 * species,
        3.4 - 0.2 * species,
        2 + 1.7 * species,
        0.6 + 0.7 * species,
    )
    measurements = [
        _maybe_edge_case(
            rng, round(rng.gauss(mean, 0.3), 1), *MISSING_VALUES, 0.0, -0.0, -1.0
        )
        for mean in means
    ]
    return measurements, _maybe_edge_case(rng, species, None, -1, 3, 2**32, chance=0.15)


def _make_flower(rng: Random, flower_id: int) -> tuple:
    measurements, target = _random_flower_sample(rng)
    return (
        flower_id,
        1,
        _random_timestamp(rng),
        *measurements,
        1 if flower_id == 1 else target,
    )


def _make_reading(rng: Random, reading_id: int) -> tuple:
    measurements, target = _random_flower_sample(rng)
    measurements = _maybe_edge_case(
        rng, measurements, None, [], measurements[:3], [*measurements, 1.0], chance=0.1
    )
    return (
        reading_id,
        None,
        _random_timestamp(rng),
        BASE_TIMESTAMP,
        measurements,
        target,
    )


def _make_guess(rng: Random, guess_id: int) -> tuple:
    probabilities = [
        _maybe_edge_case(
            rng, rng.choice((0.0, 0.1, 0.5, 1.0)), *MISSING_VALUES, -0.5, 7.0
        )
        for _ in "abc"
    ]
    model_name = _maybe_edge_case(
        rng, rng.choice(("key", "Key", "key ", "")), "rare 🌸", chance=0.01
    )
    return (
        guess_id,
        _random_skewed_id(rng),
        model_name,
        "test" if model_name == "" else rng.choice(("train", "test", "TRAIN", None)),
        rng.choice((0, 1, None) if model_name == "Key" else (0, 1, 2, -1, 2**40, None)),
        _maybe_edge_case(
            rng,
            probabilities,
            None,
            [],
            probabilities[:1],
            [*probabilities, 0.9],
            chance=0.3,
        ),
        _random_timestamp(rng),
    )


def _make_sale(rng: Random) -> tuple:
    values = [
        rng.gauss(*mean_std)
        for mean_std in ((6e4, 1e4), (4, 4), (6, 1), (3, 2), (3e4, 9e3))
    ]
    price = sum(weight * x for weight, x in zip((9, -2e3, 3e4, 1e3, 2), values))
    values = [
        _maybe_edge_case(rng, x, *MISSING_VALUES, chance=0.03)
        for x in (*values, rng.gauss(price, 2e4))
    ]
    values = _maybe_edge_case(
        rng, values, [1.0, -(2.0**63), 2.0**63, -0.9, None, None], chance=0.02
    )
    return (
        rng.choice((1, 1, 2, 3, None)),
        _random_timestamp(rng),
        *values,
        rng.choice(ADDRESSES),
    )


def _make_change(rng: Random, change_id: int) -> tuple:
    is_withdrawn = rng.random() < 0.3
    changed_at = BASE_TIMESTAMP + rng.randrange(3) * ONE_MICROSECOND
    sale = [None] * 9 if is_withdrawn else _make_sale(rng)
    return (
        change_id,
        _random_skewed_id(rng),
        changed_at,
        BASE_TIMESTAMP,
        is_withdrawn,
        *sale,
    )


def _make_estimate(rng: Random, estimate_id: int, houses: list[tuple]) -> tuple:
    house_id = _random_skewed_id(rng)
    sold_at = (
        next((house[2] for house in houses if house[0] == house_id), None)
        or BASE_TIMESTAMP
    )
    lead_time = (
        rng.choice((0, 1, 720)) * timedelta(hours=1)
        + rng.choice((-1, 0, 1)) * ONE_MICROSECOND
    )
    return (
        estimate_id,
        house_id,
        rng.choice(("valuer_a", "valuer_b", "valuer_c", "VALUER_A", "é")),
        _maybe_edge_case(rng, rng.randrange(5, 9) * 1e5, *MISSING_VALUES),
        _maybe_edge_case(rng, sold_at - lead_time, None, chance=0.2),
    )


def _make_csv_records(rng: Random) -> list[tuple]:
    """Build records for one file per edge case, one with all edge cases, and one of clean sales."""
    clean_records = (
        ",".join(map(str, _make_sale(rng)[2:8])) + ",Main St" for _ in range(300)
    )
    file_records = [
        *((f"odd {index}.csv", text) for index, text in enumerate(RECORDS)),
        *(("mixed.csv", text) for text in RECORDS),
        *(("Mixed.csv", text) for text in clean_records),
    ]
    return [(record_id, *record) for record_id, record in enumerate(file_records)]


def _make_embedding(rng: Random) -> list | None:
    """Build an embedding with index 1 constant, and index 2 constant where index 3 is non-null."""
    has_index_3 = rng.random() < 0.5
    values = [rng.random(), 0.1, 0.3 if has_index_3 else rng.random()]
    values += [
        rng.random() if has_index_3 else None,
        _maybe_edge_case(rng, -values[0], *MISSING_VALUES),
    ]
    return _maybe_edge_case(
        rng, values, None, [], values[:2], [*values, None, NAN], chance=0.2
    )
