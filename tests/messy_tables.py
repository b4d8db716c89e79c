"""Small synthetic raw tables with a high rate of data quality issues.

The data is skewed so that one listing accounts for a third of each listing-keyed table. Scrape
timestamps tie and straddle UTC midnight, and nulls and missing-value markers are frequent in
every column that allows them.
"""

import csv
import io
import random
from datetime import date, timedelta

from staylens.functions.parsing import MISSING_MARKERS
from staylens.schemas import CALENDAR_SCHEMA, LISTING_SCHEMA, REVIEW_SCHEMA
from tests.support import at

HOT_LISTING_ID = 4_000_000_007
LISTING_IDS = [HOT_LISTING_ID, -5, 0, 2**62, *range(1, 60)]
NAN = float("nan")

MALFORMED_PRICES = [
    "free",
    "$",
    " $5",
    "$5 ",
    "1e3",
    "+4",
    ".5",
    "5.",
    "$12.00\n",
    "٣",
    "Infinity",
]
MALFORMED_DATES = [
    "2016-09-31",
    "2016-9-7",
    "2016-10-07 ",
    "2016-10-07T01",
    "2016",
    "0000-10-07",
    "soon",
]
EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi"',
    "a,b",
    "lf\nhere",
    "cr\rhere",
    "cr\r\nlf",
    "end\\",
    "é😊",
]

LEXICON = [
    ("good", 0.5),
    ("great", 3.1),
    ("bad", -2.5),
    ("dirty", -1.9),
    ("noisy", -0.7),
    ("fine", 0.0),
    ("truly", 1.1),
    ("schön", 2.0),
    (":)", 2.0),
    (":d", 1.4),
    ("Meh", -0.5),
    ("good", 1.9),
]
MODIFIERS = [
    ("very", "booster"),
    ("truly", "booster"),
    ("slightly", "dampener"),
    ("not", "negation"),
    ("isn't", "negation"),
]
_WORDS = (
    "good GOOD Good! great (great) bad BAD dirty, noisy fine truly very VERY slightly not isn't NOT"
    " but BUT, room the a I :) :D :)) ... ?? ??? !!! meh SCHÖN 12 хорошо good\xa0bad"
).split(" ")


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(value, *alternatives, rate: float = 0.1):
        return choice([None, *alternatives]) if rng.random() < rate else value

    def random_string(*values, rate: float = 0.06):
        return maybe_corrupt(choice(values), *MISSING_MARKERS, rate=rate)

    def random_listing_id():
        return (
            HOT_LISTING_ID
            if rng.random() < 1 / 3
            else maybe_corrupt(choice(LISTING_IDS), 999)
        )

    def random_price():
        amount = choice(
            [rng.randint(40, 300), rng.randint(40, 300) + 0.5, 0, 1250, -20]
        )
        return maybe_corrupt(
            f"${amount:,.2f}", *MALFORMED_PRICES, *MISSING_MARKERS, rate=0.2
        )

    def random_date():
        return date(2016, 9, 1) + timedelta(
            choice([*range(12), *range(30, 130, 3), 123, 124])
        )

    def random_scrape_metadata():
        midnight = at(
            choice(
                ["2016-08-20", "2016-09-01", "2016-10-01", "2016-11-01", "2016-12-01"]
            )
        )
        offset = timedelta(
            hours=choice([-3, 0, 0, 5]), microseconds=choice([-1, 0, 0, 1])
        )
        return {
            "source_city": choice(["Boston", "Seattle"]),
            "scraped_at": midnight + offset,
        }

    def make_listing():
        return {
            "id": HOT_LISTING_ID if rng.random() < 1 / 3 else choice(LISTING_IDS),
            "price": choice([random_price(), "$100.00"]),
            "neighbourhood_group_cleansed": random_string(
                "Harbor", "harbor", "Hill", "Hill ", rate=0.15
            ),
            "city": random_string(*EDGE_CASE_STRINGS),
            "state": random_string("MA", "WA", rate=0.02),
            "market": random_string(
                *["Boston", "Seattle"] * 4, "boston", "San Francisco"
            ),
            "country": random_string("US", rate=0.02),
            "property_type": random_string("House", "Flat"),
            "room_type": random_string("Entire home", "Private room", rate=0.15),
            "accommodates": maybe_corrupt(rng.randint(1, 8), rate=0.03),
            "bathrooms": maybe_corrupt(rng.randint(0, 5) / 2, NAN, rate=0.03),
            "bedrooms": maybe_corrupt(float(rng.randint(0, 4)), NAN, rate=0.03),
            "beds": maybe_corrupt(float(rng.randint(1, 5)), NAN, rate=0.03),
            "bed_type": random_string("Real Bed", rate=0.03),
            "square_feet": maybe_corrupt(float(rng.randint(200, 2000)), NAN, 0.0),
            "minimum_nights": maybe_corrupt(rng.randint(1, 7), rate=0.03),
            "maximum_nights": choice([14, 30, 1125, 99_999_999]),
            "number_of_reviews": maybe_corrupt(int(rng.expovariate(1 / 20)), rate=0.03),
            "review_scores_rating": maybe_corrupt(
                float(rng.randint(60, 100)), NAN, rate=0.05
            ),
            "description": random_string(*EDGE_CASE_STRINGS, rate=0.3),
            **random_scrape_metadata(),
        }

    def make_calendar_night():
        return {
            "listing_id": random_listing_id(),
            "date": maybe_corrupt(random_date().isoformat(), *MALFORMED_DATES, ""),
            "available": maybe_corrupt(choice("tf"), "F", "f ", "blocked", "NA"),
            "price": choice([random_price(), None]),
            **random_scrape_metadata(),
        }

    def make_review():
        words = rng.choices(_WORDS, k=rng.randint(0, 12))
        separators = [" ", " ", " ", "\n", "\r\n", "\t", "\x0b"]
        comments = "".join(word + choice(separators) for word in words)
        return {
            "listing_id": random_listing_id(),
            "id": rng.randint(1, 250),
            "date": maybe_corrupt(random_date() - timedelta(choice([0, 0, 20, 400]))),
            "reviewer_id": maybe_corrupt(rng.randint(1, 90)),
            "reviewer_name": random_string(*EDGE_CASE_STRINGS),
            "comments": random_string(
                comments, comments, comments.upper(), "Very good!"
            ),
            "sentiments": choice(
                ["positive", "positive", "neutral", "negative", "Negative"]
            ),
            **random_scrape_metadata(),
        }

    def with_exact_duplicates(rows: list[dict]) -> list[dict]:
        """Make rows that share an (id, scraped_at) key exact duplicates of the first such row."""
        first_by_key = {}
        return [
            first_by_key.setdefault((row["id"], row["scraped_at"]), row) for row in rows
        ]

    def make_csv_file(file_id: int):
        entity, schema, make_row = choice(
            [
                ("listings", LISTING_SCHEMA, make_listing),
                ("calendar", CALENDAR_SCHEMA, make_calendar_night),
                ("reviews", REVIEW_SCHEMA, make_review),
            ]
        )
        columns = [
            *schema,
            *rng.sample(["minimum_nights", "note", "a.b, c"], choice([0, 0, 2])),
        ]
        columns = rng.sample(
            sorted(set(columns)), len(set(columns)) - choice([0, 0, 0, 1])
        )
        buffer = io.StringIO()
        line_end = choice(["\n", "\r\n"])
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(columns)
        for _ in range(choice([0, 1, 8, 20])):
            row = make_row()
            fields = [
                maybe_corrupt(row.get(name, 3), "2.0", "9" * 19, "x", rate=0.02)
                for name in columns
            ]
            writer.writerow(choice([fields] * 8 + [fields[:-1], [*fields, ""]]))
            buffer.write(choice(["", "", "", line_end]))
        content = buffer.getvalue()
        return {
            "file_id": file_id,
            "source_city": "Boston",
            "entity": entity,
            "content": choice([content, content.removesuffix(line_end)]),
        }

    def random_temperature():
        return maybe_corrupt(float(rng.randint(20, 80)), NAN)

    return {
        "listings": with_exact_duplicates([make_listing() for _ in range(300)]),
        "calendar_nights": [make_calendar_night() for _ in range(4_000)],
        "reviews": with_exact_duplicates([make_review() for _ in range(600)]),
        "labelled_reviews": [make_review() for _ in range(600)],
        "csv_files": [make_csv_file(file_id) for file_id in range(60)],
        "weather_boston": [
            dict(
                year=maybe_corrupt(d.year),
                month=d.month,
                day=maybe_corrupt(d.day, 31),
                avg_temp_f=random_temperature(),
            )
            for d in (random_date() for _ in range(70))
        ],
        "weather_seattle": [
            {
                "date": maybe_corrupt(random_date().isoformat(), *MALFORMED_DATES),
                "tmax": random_temperature(),
                "tmin": random_temperature(),
            }
            for _ in range(70)
        ],
        "sentiment_lexicon": [
            {"line_no": line_no, "token": token, "valence": valence}
            for line_no, (token, valence) in enumerate(LEXICON)
        ],
        "sentiment_modifiers": [
            {"token": token, "kind": kind} for token, kind in MODIFIERS
        ],
    }
