"""Small synthetic datasets for tests. All names, addresses and malformed values are fictitious."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthlake.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us"),
}


def write_source_parquet(
    path: Path | str, table_name: str, rows: Iterable[dict]
) -> str:
    """Write one Parquet file with a source table's full schema, filling missing columns with null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_dataset(folder: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write a dataset directory with `parts` files per table. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(parts):
            write_source_parquet(
                f"{table_path(str(folder), name)}/{part}.parquet",
                name,
                tables.get(name, [])[part::parts],
            )
    return str(folder)


def format_export_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the 12-hour US format used by the exports."""
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def format_feed_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the ISO 8601 format used by the feeds."""
    return timestamp.isoformat(timespec="milliseconds")


class EdgeCaseData:
    """Seeded generator of tables with frequent malformed values, ties, boundary values and skewed keys."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, typical: object, *edge_cases: object) -> object:
        """Return the typical value 70% of the time, otherwise an edge case or null."""
        return (
            typical
            if self.random.random() < 0.7
            else self.random.choice([*edge_cases, None])
        )

    def any_of(self, *values: object) -> object:
        return self.random.choice(values)

    def moment(self, end: datetime, days: int) -> datetime:
        """Return a random timestamp on a six-hour grid, with up to a second of jitter, to hit boundaries often."""
        return end - timedelta(
            hours=6 * self.random.randrange(4 * days),
            seconds=self.any_of(0, 0, 0, 1, -1),
        )

    def export_time(self, timestamp: datetime) -> str | None:
        text = format_export_timestamp(timestamp)
        malformed = (
            "",
            "n/a",
            "02/30/2024 01:00:00 AM",
            "1/2/2024 1:05:00 PM",
            text + " ",
            text[:10],
        )
        return self.pick(
            text,
            text,
            text.lower(),
            self.any_of(*malformed),
            format_export_timestamp(timestamp - timedelta(days=365)),
        )

    def feed_time(self, timestamp: datetime) -> str | None:
        text = format_feed_timestamp(timestamp)
        malformed = (
            "",
            "pending",
            text + "Z",
            text[:10],
            text + "0000",
            "2025-02-30T00:00:00",
            text + "\n",
        )
        return self.pick(
            text,
            text[:19],
            text[:20] + "5",
            text[:20] + "000001",
            self.any_of(*malformed),
        )

    def key(self) -> str:
        return self.any_of(
            "7", str(self.random.randrange(400)), str(self.random.randrange(40))
        )

    def borough(self) -> str | None:
        return self.pick(
            self.any_of("BRONX", "QUEENS", "BK"),
            "bk",
            " bk ",
            "Bronx",
            "\tBRONX",
            "",
            "SI",
            "Unknown",
            "éa",
        )

    def zip(self) -> str | None:
        return self.pick(
            self.any_of("10001", "10001", "10002"),
            "10003-0417",
            "10001.0",
            "100011",
            "",
            " 10001",
            "١٠٠٠١",
        )

    def address(self) -> str | None:
        variants = (
            "1 oak  st ",
            "1 OAK ST",
            "1 OKA STREET",
            "1 OAKS STRET",
            "1 ELM STREET",
            "2 OAK AVE",
            "ST",
            "STREET",
            "1",
            " ",
            "",
        )
        return self.any_of(
            "1 OAK STREET", self.pick("2 OAK AVENUE"), self.any_of(*variants)
        )

    def bbl(self) -> str:
        lot_key = f"{self.any_of(1, 2)}0000{self.random.randrange(3)}00{self.random.randrange(12):02d}"
        return self.any_of(
            "1000010001",
            lot_key,
            lot_key,
            lot_key + ".00000000",
            self.any_of("0", "", "123", "123.0", "1.00001E9"),
        )

    def number(self, low: int, high: int) -> str | None:
        edge_cases = (
            "0",
            "12.9",
            ".5",
            "-3.7",
            "+7.",
            " 8\t",
            "1,200",
            "1e3",
            "2147483648",
            "-2147483648",
            "",
            ".",
            "2030",
        )
        return self.pick(str(self.random.randrange(low, high)), *edge_cases)

    def point(self) -> dict:
        spread = self.any_of(0, 0.001, 0.008)
        lat, lon = (
            f"{base + self.random.uniform(0, spread):.7f}"
            for base in (40.7005, -73.9005)
        )
        edge_cases = (
            (lon, lat),
            ("0", "0"),
            ("NaN", lon),
            (lat, None),
            ("4.07e1", lon),
            (" " + lat, lon),
            ("42", "-75"),
        )
        return dict(
            zip(
                ("latitude", "longitude"),
                self.pick((lat, lon), *edge_cases) or (lat, lon),
            )
        )

    def request(self) -> dict:
        complaint_types = (
            "heating",
            "heat/hot water",
            "heating",
            "mold",
            "boiler",
            "forms",
            "safety",
            "elevator",
            "appliance",
        )
        return {
            "status": self.pick(
                self.any_of("Closed", "Open"), "CLOSED", "closed ", "Pending", ""
            ),
            "agency": self.pick("HPD", "DOB", "hpd", "HPD ", ""),
            "complaint_type": self.pick(
                self.any_of(*complaint_types),
                "HEATING",
                " mold ",
                "mold\t",
                "noise",
                "",
            ),
            "descriptor": self.pick(
                "radiator cold",
                'said "no",\nthen left',
                "back\\slash ",
                "кран 🚰",
                "a\r\nb",
                "",
            ),
            "incident_zip": self.zip(),
            "incident_address": self.address(),
            "city": self.pick(
                "OAKTON", "", ' "Oak",\\', "a\r\nb\n", "#", "\r", '""', "null", "\0"
            ),
            "borough": self.borough(),
            **self.point(),
        }

    def problem(self) -> dict:
        return {
            "unique_key": self.pick(self.key(), "07", "7.0", "7 ", ""),
            "borough": self.borough(),
            "bbl": self.pick(self.bbl(), self.bbl(), self.bbl()),
            "problem_type": self.pick(
                "EMERGENCY", "NON EMERGENCY", "Immediate Emergency", "EMERGENCY "
            ),
            "problem_status": self.pick(
                self.any_of("OPEN", "CLOSE"), "open", "Close", ""
            ),
        }

    def request_times(self, formatter, created_at: datetime) -> dict:
        closed_at = created_at + timedelta(
            hours=6 * self.random.randrange(-2, 40), seconds=self.any_of(0, 0, -1)
        )
        updated_at = self.moment(datetime(2025, 8, 2), 2)
        columns = ("created_date", "closed_date", "resolution_action_updated_date")
        return dict(zip(columns, map(formatter, (created_at, closed_at, updated_at))))

    def problem_times(self, formatter, received_at: datetime) -> dict:
        status_changed_at = received_at + timedelta(
            hours=self.any_of(0, 6, 72, 78), seconds=self.any_of(0, 1)
        )
        return {
            "received_date": formatter(received_at),
            "problem_status_date": formatter(status_changed_at),
        }

    def delivered(self, rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        delivery_ids = self.random.sample(range(-5, 10 * len(rows)), len(rows))
        delivery_metadata = (
            {
                "delivery_id": delivery_id,
                "fetched_at": self.moment(datetime(2025, 9, 10), 40),
            }
            for delivery_id in delivery_ids
        )
        return [row | metadata for row, metadata in zip(rows, delivery_metadata)]

    def with_copies(self, rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def page(self, page_id: int, previous_pages: list[dict]) -> dict:
        feed = (
            self.pick(self.any_of("complaints", "inspections"), "complaints")
            or "permits"
        )
        day = datetime(2025, 11, 13)
        records = [
            self.request()
            | self.problem()
            | self.request_times(self.feed_time, self.moment(day, 4))
            | self.problem_times(self.feed_time, self.moment(day, 4))
            | self.any_of(
                {},
                {},
                {"incident_zip": 10001, "Agency": True},
                {"place": {"x": [1]}},
                {"place": [], "": 1.5},
            )
            for _ in range(self.random.randrange(8))
        ]
        payload = json.dumps(
            [
                {k: v for k, v in record.items() if self.pick(True)}
                for record in records
            ],
            indent=1,
        )
        malformed_payloads = (
            payload[:-9],
            payload + "]",
            payload + payload,
            " \r\n\t",
            "null",
            '{"error": true}',
            '[{"a": 1}, 2]',
            "[{}, null]",
        )
        body = self.pick(
            payload,
            *malformed_payloads,
            "[{'a': 1}]",
            *(page["body"] for page in previous_pages[:1] * 12),
        )
        status = self.pick(200, 200, 200, 500, 206) or 200
        return {
            "page_id": page_id,
            "feed": feed,
            "fetched_at": self.moment(day, 3),
            "http_status": status,
            "body": body,
        }

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for the exports, both feeds and the feed pages, keyed by table name."""
        export_end = datetime(2025, 8, 3)
        feed_end = datetime(2025, 9, 9)
        pages = []
        for page_id in range(80, 0, -1):
            pages.append(self.page(page_id, pages))
        lots = (
            {
                "bbl": self.bbl(),
                "borough": self.borough(),
                "postcode": self.zip(),
                "address": self.address(),
                "landuse": self.pick(
                    str(self.random.randrange(1, 13)), "01", "1.0", ""
                ),
                "ownername": self.pick(
                    f"OAK {self.random.randrange(14)} LLC",
                    "oak 1, l.l.c.",
                    " . ",
                    "ÉRABLE",
                    "érable",
                ),
                "unitsres": self.number(0, 40),
                "yearbuilt": self.pick(
                    self.number(1890, 2026), "1600", "1599", "2025", "2026"
                ),
                "lotarea": self.number(100, 9000),
                **self.point(),
            }
            for _ in range(60)
        )
        buildings = (
            {
                "project_id": str(i // 2),
                "building_id": self.pick(str(i // 2)),
                "building_completion_date": self.pick(
                    "07/01/2025",
                    "08/01/2022",
                    "08/01/2024",
                    "07/31/2022",
                    "TBD",
                    "7/1/2025",
                ),
                "borough": self.borough(),
                "postcode": self.zip(),
                "bbl": self.pick(self.bbl()),
                "total_units": self.number(1, 9),
                **self.point(),
            }
            for i in range(40)
        )
        complaints = (
            {
                "unique_key": key,
                **self.request(),
                **self.request_times(self.export_time, self.moment(export_end, days)),
            }
            for key, days in zip(["", *map(str, range(399))], [1, 60, 60, 500] * 100)
        )
        inspections = (
            {
                "problem_id": key,
                **self.problem(),
                **self.problem_times(self.export_time, self.moment(export_end, 9)),
            }
            for key in map(str, range(700))
        )
        return {
            "complaints": self.with_copies(complaints),
            "inspections": self.with_copies(inspections),
            "lots": self.with_copies(lots),
            "affordable": self.with_copies(buildings),
            "complaint_feed": self.delivered(
                {
                    "unique_key": self.any_of(
                        self.key(), str(self.random.randrange(390, 430))
                    )
                }
                | self.request()
                | self.request_times(
                    self.feed_time, self.moment(datetime(2025, 8, 20), 3)
                )
                for _ in range(500)
            ),
            "inspection_feed": self.delivered(
                {"problem_id": self.key()}
                | self.problem()
                | self.problem_times(self.feed_time, self.moment(feed_end, 5))
                for _ in range(400)
            ),
            "feed_pages": pages,
        }
