"""A small dataset of edge cases and data quality problems. All values, including the malformed ones, are synthetic.

The data is skewed: one ad, search, user, row number and duplicate row each account for about a third of their table.
Ids are sparse and include both ends of the 64-bit range.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import Dataset

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)
HOT_USER_ID = 59703
# The logs span the start of daylight saving time in North America.
START_TIME = datetime(2024, 3, 1)

TEXTS = [
    *(
        "plain",
        "",
        None,
        "NA",
        " padded ",
        "comma, inside",
        'a "quote"',
        '"',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "windows\r\nline",
        "\r",
        "tab\t",
        "Объявление",
        "😀 emoji",
        "#hash",
        "x" * 5_000,
    ),
]
PRICES = [
    *(
        "1200",
        "15.99",
        "0",
        "350",
        "80.0",
        "1.2e+03",
        " 45 ",
        "+7",
        ".5",
        "5.",
        "-3",
        "999999999999",
    ),
    *(
        "",
        None,
        "on request",
        "15,50",
        "12 000",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "\t9",
        "9\n",
        "١٢",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "NA",
        "junk",
        "2024-02-30 10:00:00.0",
        "2024-03-05",
        "2024-03-05T10:00:00",
        "05.03.2024 10:00:00",
    ),
    *(
        " 2024-03-05 10:00:00",
        "2024-3-5 10:00:00.000",
        "2024-03-05 24:00:00",
        "2024-03-05 23:59:60",
    ),
    *(
        "0000-01-01 00:00:00",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.9",
        '2024-03-05 10:00:00, "and" more',
    ),
]
EDGE_CASE_RATES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    1.0,
    1.5,
    -0.25,
    0.00001,
    0.00001,
    0.5,
    0.015625,
]
EDGE_CASE_CSV_FIELDS = [
    *(
        "NA",
        "",
        '""',
        '"NA"',
        '"07"',
        "+3",
        "-4",
        "0" * 25 + "2",
        "other",
        " 1",
        "1.5",
        '"1',
        '1"',
        '""1""',
        '"',
    ),
    *(str(LONG_MAX + 1), "na", "१"),
]
CATEGORY_HEADER = '"","AdID","CategoryID","IsClick","Position","ParentCategoryID"'
DEVICE_HEADER = (
    '"","UserID","ParentCategoryID","IsClick","UserAgentFamilyID","UserDeviceID","UserAgentOSID",'
    '"ViewDate","Years","Month","DayOfMonth","Hour"'
)


def build(data_dir: Path, seed: int = 7) -> Dataset:
    """Generate the edge-case tables and write them to ``data_dir``."""
    rng = random.Random(seed)

    def make_ids(count: int, *fixed_ids: int) -> list[int]:
        return [
            *fixed_ids,
            LONG_MAX,
            LONG_MIN,
            0,
            -1,
            *(rng.getrandbits(62) for _ in range(count)),
        ]

    def maybe_pick(choices: list, default, probability: float = 0.08):
        return rng.choice(choices) if rng.random() < probability else default

    def pick_key(keys: list[int]) -> int | None:
        return maybe_pick(
            [None, 424242], maybe_pick(keys[:1], rng.choice(keys), 1 / 3), 0.05
        )

    def pick_time() -> datetime:
        return START_TIME + timedelta(
            days=rng.randrange(21),
            hours=rng.randrange(4),
            minutes=15 * rng.randrange(4),
        )

    category_ids = [500001, 2, 7, 10, 11, LONG_MAX]
    location_ids = make_ids(8, 5)
    user_ids = make_ids(40, HOT_USER_ID)
    ad_ids = make_ids(60, 7041)
    search_ids = make_ids(400, 100)

    def pick_code() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, None])

    searches = [
        (
            search_ids[0],
            HOT_USER_ID,
            START_TIME + timedelta(days=9),
            location_ids[0],
            500001,
            1,
            "",
        )
    ]
    for search_id in search_ids[1:]:
        ts = maybe_pick(
            [None, pick_time() + timedelta(microseconds=1)], pick_time(), 0.15
        )
        rest = rng.choice([0, 1, None]), rng.choice(TEXTS[:-1])
        searches.append(
            (
                search_id,
                pick_key(user_ids),
                ts,
                pick_key(location_ids),
                pick_key(category_ids),
                *rest,
            )
        )

    ads = [(ad_ids[0], 500001, location_ids[0], "100", 1, "hot", "")]
    for i, ad_id in enumerate(ad_ids[1:]):
        price = PRICES[i % len(PRICES)]
        title = TEXTS[i % len(TEXTS)]
        rest = price, maybe_pick([0, None, 2], 1, 0.2), title, rng.choice(TEXTS)
        ads.append((ad_id, pick_key(category_ids), pick_key(location_ids), *rest))

    def make_placement() -> tuple:
        return (
            pick_key(search_ids),
            pick_key(ad_ids),
            maybe_pick([None, 4], rng.choice([1, 7])),
        )

    def make_impression() -> tuple:
        rate = round(rng.random() ** 2, 3)
        label = maybe_pick([None, 2, -1], int(rng.random() < rate / 2))
        return (
            *make_placement(),
            maybe_pick([1, 2, None], 3, 0.2),
            maybe_pick(EDGE_CASE_RATES, rate, 0.15),
            label,
        )

    def make_activity_log(count: int) -> list[tuple]:
        duplicate_row = (HOT_USER_ID, 7041, "2024-03-10 00:30:00.0")
        rows = (
            (
                pick_key(user_ids),
                pick_key(ad_ids),
                maybe_pick(EDGE_CASE_DATES, f"{pick_time()}.5", 0.2),
            )
            for _ in range(count)
        )
        return [maybe_pick([duplicate_row], row, 1 / 3) for row in rows]

    def make_csv_lines(header: str, make_fields) -> list[tuple]:
        def make_line() -> str | None:
            row_no = maybe_pick([5, 5, 5, 5, "NA", LONG_MAX], rng.randrange(300), 0.45)
            text = ",".join(
                maybe_pick(EDGE_CASE_CSV_FIELDS, str(field), 0.03)
                for field in [f'"{row_no}"', *make_fields()]
            )
            return maybe_pick(
                [
                    None,
                    "",
                    header,
                    text[:9],
                    f"{text},1",
                    f"{text},{text}",
                    f"{text}\n",
                ],
                text,
            )

        return [
            (-5, None),
            (-4, ""),
            (-3, header),
            *((i * 3, make_line()) for i in range(300)),
        ][::-1]

    def make_category_fields() -> list:
        return [
            rng.randrange(50),
            rng.choice(category_ids),
            maybe_pick([0], 1),
            rng.choice([1, 7]),
            rng.choice([5, 6]),
        ]

    def make_device_fields() -> list:
        ts = pick_time()
        codes = [rng.choice([1, 1, 2, 3]) for _ in range(3)]
        date = maybe_pick(["unknown", "2024-02-30 01:00:00"], f"{ts}.0")
        date_parts = [
            f'"{part:02}"' for part in (ts.year, ts.month, ts.day, rng.randrange(24))
        ]
        return [
            rng.choice(user_ids),
            rng.choice([5, 6]),
            maybe_pick([0], 1),
            *codes,
            f'"{date}"',
            *date_parts,
        ]

    duplicate_impression = (search_ids[0], ad_ids[0], 1, 3, 0.25, 0)
    return Dataset.of(
        data_dir,
        impressions=[
            (key, *maybe_pick([duplicate_impression], make_impression(), 1 / 3))
            for key in make_ids(4_000)
        ],
        scoring_impressions=[
            (
                key,
                *make_placement(),
                maybe_pick(EDGE_CASE_RATES, round(rng.random(), 3), 0.2),
            )
            for key in make_ids(300)
        ],
        searches=searches,
        ads=ads,
        users=[
            (HOT_USER_ID, 1, 1, 1),
            *(
                (user_id, pick_code(), pick_code(), pick_code())
                for user_id in user_ids[1:]
            ),
            (999, 1, 1, 1),
        ],
        categories=zip(category_ids, [5, 5, 1, None, 2, LONG_MAX], strict=True),
        locations=[
            (location_id, rng.choice([1, 2, None])) for location_id in location_ids
        ],
        visits=make_activity_log(400),
        phone_requests=make_activity_log(150),
        category_click_lines=make_csv_lines(CATEGORY_HEADER, make_category_fields),
        device_click_lines=make_csv_lines(DEVICE_HEADER, make_device_fields),
    )
