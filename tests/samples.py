"""Helpers for building small test exports. All IDs, addresses and corrupt values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from funnelwright.sources.exports import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}

BLANKS = [None, "", " ", "\t", "\xa0\n"]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as `"name string, seen date"`."""
    column_types = dict(column.split() for column in schema.split(", "))
    return _to_spark_df(
        spark, column_types, [dict(zip(column_types, row)) for row in rows]
    )


def make_export_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named export's schema, filling omitted columns with null."""
    return _to_spark_df(spark, SCHEMAS[name], rows)


def add_export_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file to the named export."""
    export_dir = folder / f"{name}.parquet"
    export_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(export_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows), staging_path := folder / "draft"
    )
    staging_path.rename(export_dir / f"part-{part_number}.parquet")


def write_exports(folder: Path, **rows_by_export: list[dict]) -> Path:
    """Write each export as two part files. Exports with no rows supplied are written empty."""
    for name in SCHEMAS:
        for part in (0, 1):
            add_export_file(folder, name, rows_by_export.get(name, [])[part::2])
    return folder


def event(user_id, event_type, event_ts, event_id="e1", session_id=None) -> dict:
    """Build a `raw_events` record."""
    raw_ts = str(event_ts) if isinstance(event_ts, datetime) else event_ts
    return dict(
        zip(SCHEMAS["raw_events"], (event_id, user_id, event_type, raw_ts, session_id))
    )


def generate_edge_case_exports(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality data with frequent ties, duplicates and window boundary values."""
    return _EdgeCaseRowGenerator(seed).exports()


def _to_spark_df(
    spark: SparkSession, column_types: dict[str, str], rows: list[dict]
) -> DataFrame:
    schema = ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
    return spark.createDataFrame(_to_arrow_table(column_types, rows), schema)


def _to_arrow_table(column_types: dict[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


class _EdgeCaseRowGenerator:
    """Generate skewed exports in which the `kiosk` account is a hot key with many signups."""

    # The offsets from this timestamp span the end of daylight saving time in North America.
    START = datetime(2024, 10, 26, 23, 30)
    HOURS = (
        0,
        0,
        0.5,
        1,
        4,
        24,
        24.5,
        48,
        72,
        168,
        174,
        175,
        192,
        336,
        900,
        -24,
        -1500,
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def exports(self) -> dict[str, list[dict]]:
        events = self._rows(self._event, 1500)
        retries = [
            row | {"event_id": self._id("e")} for row in self.random.sample(events, 150)
        ]
        delivery_times = (
            datetime(2024, 11, 5),
            datetime(2024, 12, 31),
            datetime(2025, 1, 1),
        )
        deliveries = self._rows(self._event, 200) + retries + retries[:30]
        users = self._rows(self._user, 100)
        for user in users[2::9]:
            user["lifecycle_stage"] = " Closed"
        return {
            "raw_users": users,
            "raw_events": events,
            "raw_marketing_clicks": self._rows(self._click, 250),
            "raw_subscriptions": self._rows(self._subscription, 110),
            "raw_feature_flags": self._rows(self._flag, 150),
            "raw_event_deliveries": [
                row | {"delivered_at": self._any(*delivery_times)} for row in deliveries
            ],
            "raw_event_lines": [self._line(line_id) for line_id in range(90)],
            "currency_rates": [
                {
                    "currency": currency,
                    "rate_date": rate_date,
                    "usd_rate": Decimal(rate),
                }
                for currency, rate_date, rate in [
                    ("EUR", date(2024, 8, 1), "1.1"),
                    ("EUR", date(2024, 10, 27), "1.25"),
                    ("EUR", date(2024, 11, 2), "1.05"),
                    ("GBP", date(2024, 10, 28), "1.3"),
                ]
            ],
            "raw_invoices": [self._invoice_entry(entry_id) for entry_id in range(300)],
        }

    def _any(self, *values):
        return self.random.choice(values)

    def _rarely(self, default, *rare_values):
        return self._any(*rare_values) if self.random.random() < 0.1 else default

    def _rows(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 10)

    def _id(self, prefix: str) -> str | None:
        return self._rarely(f"{prefix}{self.random.randrange(30)}", *BLANKS)

    def _user_id(self) -> str | None:
        user_id = f"u{self.random.randrange(60)}"
        return self._rarely(
            self._any("kiosk", *[user_id] * 3), *BLANKS, " u1", "u2\t", "ü", "😀"
        )

    def _moment(self) -> datetime:
        jitter = timedelta(microseconds=self._rarely(0, -1, 1))
        return self.START + timedelta(hours=self._any(*self.HOURS)) + jitter

    def _channel(self) -> str | None:
        return self._any(
            "search", " search", "Search", "social\xa0", "Unknown", None, "", " "
        )

    def _user(self) -> dict:
        return {
            "user_id": self._user_id(),
            "email": self._rarely(
                f" M{self.random.randrange(300)}@X.example", "a@x.example", ""
            ),
            "signup_date": self._rarely(self._moment(), None),
            "utm_source": self._channel(),
            "lifecycle_stage": self._any("new", None),
            "raw_country": self._any(
                "U.S.", " usa ", "uk", "FRANCE", " Perú", "", None
            ),
            "external_id": self._rarely(
                f"x{self.random.randrange(300)}", "a@x.example", *BLANKS
            ),
        }

    def _event(self) -> dict:
        ts = self._moment()
        valid_ts = self._any(
            str(ts),
            f"{ts.isoformat()}Z",
            f"\t{ts} UTC ",
            f"{(ts + timedelta(hours=1)).isoformat()}+01",
            f"{ts - timedelta(hours=5, minutes=30)}-05:30",
            f"{ts.replace(tzinfo=timezone.utc).timestamp() * 1000:.0f}",
            f"{ts.year}-{ts.month}-{ts.day}",
        )
        invalid_ts = (
            "now",
            "12:30",
            "2024-02-30",
            "10/27/2024",
            "2010-01-01",
            "2030-01-01",
            None,
        )
        event_type = self._any(
            "page_view", "page_view", "search", "complete_quiz", "start_trial"
        )
        return event(
            self._user_id(),
            self._rarely(event_type, None, None, "", " ", "Complete_Quiz ", "SEARCH"),
            self._rarely(valid_ts, *invalid_ts, "2025-01-01 00:00:00"),
            self._id("e"),
            self._rarely(f"s{self.random.randrange(900)}", "undefined", *BLANKS),
        )

    def _click(self) -> dict:
        campaigns = (
            "new_user",
            "retargeting",
            " Promo_Q3",
            "summer_sale",
            "other",
            " ",
            None,
        )
        return {
            "click_id": self._id("c"),
            "user_id": self._user_id(),
            "utm_source": self._channel(),
            "utm_campaign": self._any(*campaigns),
            "clicked_at": self._rarely(self._moment(), None),
        }

    def _subscription(self) -> dict:
        start = self._moment().date()
        end = start + timedelta(days=self._any(-1, 0, 0, 1, 5, 30, 70))
        end_dates = (f"{end:%m/%d/%Y}", f" {end.month}/{end.day}/{end.year}") * 2
        return {
            "subscription_id": self._id("b"),
            "user_id": self._user_id(),
            "plan": self._any("basic", " PRO", "team", "", None),
            "amount": self._rarely(
                self._any("9.99", " 20 ", "-5", "1.0000000005"), "n/a", None
            ),
            "currency": self._any("usd", "EUR", " eur", "GBP", "XXX", None),
            "start_date": self._rarely(start, None),
            "end_date": self._rarely(
                self._any(*end_dates, None), "02/30/2024", str(end), "12/31/2099"
            ),
            "invoice_id": self._id("i"),
        }

    def _invoice_entry(self, entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "invoice_id": self._rarely(
                f"i{self.random.randrange(150)}", " i1", *BLANKS
            ),
            "subscription_id": self._rarely(self._id("b"), "manual"),
            "billed_on": self._rarely(self._moment().date(), None, date(2025, 1, 1)),
            "amount": self._rarely(Decimal(self._any("9.99", "20", "-5", "1")), None),
            "currency": self._any("usd", "EUR", " eur", "GBP", "XXX", None),
            "status": self._any("paid", "paid", " Open", "VOID ", "", None),
            "recorded_at": self._rarely(self._moment(), None),
        }

    def _flag(self) -> dict:
        names = (
            "qs_v1",
            "quickstart_v1",
            " QuickStart",
            "QS_V1",
            "Dark_Mode",
            "beta",
            "",
            None,
        )
        return {
            "user_id": self._user_id(),
            "flag_name": self._any(*names),
            "exposed_at": self._rarely(self._moment(), None),
        }

    def _line(self, line_id: int) -> dict:
        valid_fields = (
            "a",
            " b ",
            "",
            '""',
            '"c,d"',
            '"say ""hi"""',
            "back\\slash",
            '""""',
        )
        fields = [
            self._rarely(self._any(*valid_fields), '"open', 'in"side', '"a"b"', "x\r")
            for _ in range(self._rarely(5, 0, 4, 6))
        ]
        return {
            "line_id": line_id,
            "file_name": f"events-{line_id // 30}.csv",
            "line_no": line_id % 30 + 1,
            "line": ",".join(fields) + self._any("", "\r"),
        }
