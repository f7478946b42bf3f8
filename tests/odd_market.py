"""Generate a small, fully synthetic market dataset with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates and rows on window boundaries are frequent.
One hot key accounts for a third of the activity.
"""

import random
from datetime import date, datetime, time, timedelta

from hcplens.sources.schemas import FEEDS

HOT_ID = "H00"
IDS = [f"H{number:02d}" for number in range(1, 40)] + [
    "h01",
    " H02",
    "H03 ",
    "",
    "É7",
    "😀",
    "￮",
]
UNMATCHED_IDS = ["X1", "h04", " h05 ", "H01 "]
NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        "Ann-Lee.",
        "Anne Lee",
        "An Lee",
        "Ann Lea",
        "Nan Lee",
        "Änn Lee",
    ),
    *(
        "Änn Lee",
        "😀nn Lee",
        'Bo "Doc" Ray, MD',
        "Bo Ray",
        "B",
        "C",
        ". ,-",
        "",
        " Cy Orr ",
    ),
]
STATUSES = ["Active", "aCTIVE", "Active", " active", "ACTİVE", "On Leave", "Terminated"]
EDGE_CASE_CSV_VALUES = [
    "2023-02-30",
    "2023-2-3",
    "3,0",
    "n/a",
    "NaN",
    "1d",
    "+.5e1",
    "5.",
]
SEND_TIMES = [time(0), time(2, 30), time(23, 59, 59)]
HISTORICAL_DATES = [date(1970, 1, 1), date(2015, 5, 5)]
FIRST_MONDAY = date(2021, 11, 1)
LAST_EVENT_DATE = date(2024, 2, 29)
BOUNDARY_DATES = [
    *(date(2022, 2, 27), date(2022, 2, 28), date(2023, 2, 27), date(2023, 2, 28)),
    *(date(2021, 12, 30), date(2021, 12, 31), date(2022, 12, 30), date(2022, 12, 31)),
    *(date(2023, 1, 1), date(2023, 3, 11), date(2023, 3, 12), date(2023, 12, 31)),
]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {feed.name: generator.feed(feed.label) for feed in FEEDS}
    ingest_tables = {
        "csv_lines": generator.csv_lines(),
        "roster_updates": generator.changes(
            generator.feed("roster") + [generator.roster(HOT_ID)] * 5
        ),
        "sales_restatements": generator.changes(
            [generator.restated(row) for row in tables["weekly_sales"][:60] * 2]
            + generator.feed("sales")[:20]
        ),
    }
    opt_outs = [
        (*row[:3], "Unsubscribed", row[4]) for row in tables["email_activity"][:20]
    ]
    tables["email_activity"] += opt_outs
    return tables | ingest_tables | generator.side_tables()


class _EdgeCaseGenerator:
    SIZES = {"roster": 90, "sales": 900, "email": 1200, "calls": 900, "kol": 110}

    def __init__(self, rng):
        self.rng = rng
        self.pick = rng.choice

    def feed(self, label):
        rows = [
            self.with_nulls(getattr(self, label)()) for _ in range(self.SIZES[label])
        ]
        rows += self.rng.choices(rows, k=len(rows) // 8)
        self.rng.shuffle(rows)
        return rows

    def with_nulls(self, row):
        return tuple(None if self.rng.random() < 0.06 else value for value in row)

    def hcp(self):
        return (
            HOT_ID
            if self.rng.random() < 1 / 3
            else self.pick(IDS[:30] + IDS[39:] + UNMATCHED_IDS)
        )

    def day(self, days=850):
        if self.rng.random() < 0.15:
            return self.pick(BOUNDARY_DATES)
        return FIRST_MONDAY + timedelta(self.rng.randrange(days))

    def money(self):
        return self.pick(
            [0.0, 0.1, 0.2, 0.3, 50.0, 50.0, -50.0, self.rng.randrange(90_000) / 100]
        )

    def roster(self, hcp_id=None):
        tenure_boundaries = [
            LAST_EVENT_DATE - timedelta(days) for days in (179, 180, -5)
        ]
        return (
            hcp_id or self.pick([HOT_ID, *IDS]),
            self.pick(NAMES),
            self.pick(["Ulm", "Ulm", "Ulm", "ulm", "Åby"]),
            self.pick(["N", "S", " S"]),
            self.pick(["GP", "GP", "GP", "ENT", "gp"]),
            self.pick(["Permanent", "PERMANENT", "permanent ", "Locum"]),
            self.pick(STATUSES),
            self.pick([*HISTORICAL_DATES, self.day(), self.day(), *tenure_boundaries]),
        )

    def sales(self):
        monday = FIRST_MONDAY + timedelta(weeks=self.rng.randrange(120))
        week = self.day() if self.rng.random() < 0.15 else monday
        return (
            self.hcp(),
            week,
            self.money(),
            self.money(),
            self.pick(["Retail", "retail", ""]),
        )

    def email(self):
        email_id = self.rng.randrange(260)
        email_generator = _EdgeCaseGenerator(random.Random(email_id))
        sent_at = datetime.combine(
            email_generator.day(880), email_generator.pick(SEND_TIMES)
        )
        hours = self.pick([0, 0, 0, 1, -1, 24, 25, 48])
        offset = timedelta(hours=hours, microseconds=self.pick([0, 0, 1]))
        statuses = [
            "Sent",
            "Sent",
            "Delivered",
            "Delivered",
            "Opened",
            "opened",
            "Bounced",
            "Été",
        ]
        campaigns = ["C1", "C2", "c2", "", "😀"]
        campaign = (
            email_generator.pick(campaigns) if email_id % 5 else self.pick(["C1", "C3"])
        )
        return (
            email_generator.hcp(),
            f"T{email_id % 200}",
            sent_at + offset,
            self.pick(statuses),
            campaign,
        )

    def calls(self):
        call_date = self.day(880)
        quarter = f"{call_date.year}-Q{(call_date.month + 2) // 3}"
        return (
            self.hcp(),
            call_date,
            self.pick(
                [
                    "Planned",
                    "Planned",
                    "Actual",
                    "Actual",
                    "Actual",
                    "actual",
                    "Cancelled",
                ]
            ),
            self.pick([None, 0.0, 1.0, 2.0, 10.0, -1.0]),
            self.pick([None, 0.0, 0.5, 1.0, 1.0, 7.0, -1.0]),
            "Briefing",
            self.pick([quarter] * 8 + ["Q3 2023", "2023-Q5", "2023-Q1\n", "٢٠٢٣-Q1"]),
        )

    def kol(self):
        event_id = f"E{self.pick([0, self.rng.randrange(60), self.rng.randrange(60)])}"
        event_date = LAST_EVENT_DATE if self.rng.random() < 0.05 else self.day()
        return self.hcp(), event_id, "Workshop", event_date, 'The "panel", 症例', "Hall"

    def restated(self, row):
        return row[0], row[1], self.money(), self.pick([None, self.money()]), row[4]

    def change_time(self):
        return datetime(2024, 3, 10, self.rng.randrange(4), 30)

    def changes(self, records):
        change_ids = self.rng.sample(range(10_000), len(records))
        rows = [
            (change_id, self.change_time(), self.pick([True, False, None]), *record)
            for change_id, record in zip(change_ids, records)
        ]
        rows += self.rng.choices(rows, k=10)
        self.rng.shuffle(rows)
        return rows

    def side_tables(self):
        """Generate the experiment, territory, rep and consent tables. The first column is the row ID."""
        start_dates = [
            date(2022, 4, 1),
            date(2023, 1, 1),
            date(2022, 11, 30),
            date(2024, 4, 1),
        ]
        row_factories = {
            "call_experiment": lambda: (
                self.hcp(),
                self.pick([*start_dates * 8, self.day()]),
                self.pick(["More", "More", "Fewer", "Fewer", "more"]),
            ),
            "territory_assignments": lambda: (
                self.hcp(),
                self.rng.randrange(6),
                self.day(900),
            ),
            "sales_reps": lambda: (
                "Rep",
                self.rng.randrange(2, 80),
                self.pick([-1, 0, 75, 330]),
            ),
            "consent_events": lambda: (
                self.hcp(),
                self.email()[2],
                self.pick(["Subscribed", "Unsubscribed", "subscribed"]),
            ),
        }
        tables = {}
        for name, make_row in row_factories.items():
            rows = [
                (n, *self.with_nulls(make_row()))
                for n in self.rng.sample(range(10_000), 150)
            ]
            tables[name] = rows + self.rng.choices(rows, k=15)
        return tables

    def csv_lines(self):
        lines = [("other", "notes.csv", 1, "a,b"), ("other", "notes.csv", 2, "1,2")]
        for feed in FEEDS:
            header = ",".join(feed.columns)
            header_variants = [
                header,
                "﻿" + header.upper(),
                header.replace("hcp_id", "id"),
                header + " ",
            ]
            data_lines = [self.csv_line(row) for row in self.feed(feed.label)]
            for file_index, file_header in enumerate(header_variants):
                body = data_lines[file_index::3] if file_index < 3 else []
                file_name = f"{feed.label}_{file_index}.csv"
                lines += [
                    (feed.label, file_name, line_no, text)
                    for line_no, text in enumerate([file_header, *body], 1)
                ]
        self.rng.shuffle(lines)
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def csv_line(self, row):
        """Format a row as a CSV line, occasionally making it malformed on purpose."""
        cells = [self.csv_cell(value) for value in row]
        malformed_rows = [
            cells[:-1],
            cells[:1],
            [*cells, "extra"],
            [*cells, ""],
            [""],
            ["   "],
        ]
        return ",".join(self.pick(malformed_rows) if self.rng.random() < 0.1 else cells)

    def csv_cell(self, value):
        text = "" if value is None else str(value).replace("\n", "")
        if (
            value is not None
            and not isinstance(value, str)
            and self.rng.random() < 0.15
        ):
            text = self.pick([f" {text}", f"{text} ", *EDGE_CASE_CSV_VALUES])
        if "," in text or '"' in text or self.rng.random() < 0.1:
            return '"' + text.replace('"', '\\"') + '"'
        return text
