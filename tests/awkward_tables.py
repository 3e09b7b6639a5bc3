"""Small synthetic versions of all input tables, with a high rate of edge cases.

Timestamps fall on or near query boundaries, one device is a hot key in both logs, IDs and names
contain characters that need escaping in paths, CSV and SQL, and nullable columns are often null.
"""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

from tests.support import DAY, EURO, make_device_id

_TEXT = pa.string()
_LONG = pa.int64()
_DATE = pa.date32()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_FILE_COLUMNS = {"audience": _TEXT, "file_day": _DATE}
_SPEND_COLUMNS = {"campaign_id": _LONG, "cost_eur": _LONG, "event_type": _TEXT}
_STORED_OUTCOME_COLUMNS = {
    "revenue_eur": _LONG,
    **_FILE_COLUMNS,
    "revenue_event": _TEXT,
}
_LEGACY_OUTCOME_COLUMNS = {"ts": _TEXT, "user_id": _TEXT, **_STORED_OUTCOME_COLUMNS}
_COMPACT_OUTCOME_COLUMNS = {
    "ts": pa.int32(),
    "user_hash": _LONG,
    **_STORED_OUTCOME_COLUMNS,
}
_TRIAL_COLUMNS = {"ts": _TIME, "user_id": _TEXT, "file_day": _DATE}
COLUMNS = {
    "marks_and_spend": {
        "ts": _TIME,
        "user_id": _TEXT,
        "ab_test_group": _TEXT,
        **_SPEND_COLUMNS,
        **_FILE_COLUMNS,
    },
    "attributions": {
        "ts": _TIME,
        "user_id": _TEXT,
        "partner_event": _TEXT,
        "revenue_eur": _LONG,
        "appsflyer_deduplicated": _FLAG,
        "event_data": _TEXT,
        **_FILE_COLUMNS,
    },
    "log_files": {
        "file_id": _LONG,
        "log_name": _TEXT,
        "delivered_at": _TIME,
        "header_text": _TEXT,
        **_FILE_COLUMNS,
    },
    "log_lines": {"line_id": _LONG, "file_id": _LONG, "line_text": _TEXT},
    "stored_marks_old": {
        "ts": _TEXT,
        "user_id": _TEXT,
        "ab_test_group": _TEXT,
        "campaign_name": _TEXT,
        **_SPEND_COLUMNS,
        **_FILE_COLUMNS,
    },
    "stored_marks": {
        "ts": pa.int32(),
        "user_hash": _LONG,
        "ab_test_group": _FLAG,
        **_SPEND_COLUMNS,
        **_FILE_COLUMNS,
    },
    "stored_outcomes_old": {**_LEGACY_OUTCOME_COLUMNS, "appsflyer_deduplicated": _FLAG},
    "stored_outcomes_old_noflag": {**_LEGACY_OUTCOME_COLUMNS, "sdk_version": _TEXT},
    "stored_outcomes": {**_COMPACT_OUTCOME_COLUMNS, "appsflyer_deduplicated": _FLAG},
    "stored_outcomes_noflag": {**_COMPACT_OUTCOME_COLUMNS, "sdk_version": _TEXT},
    "spend_trials": {**_TRIAL_COLUMNS, "campaign_id": _LONG, "spend_eur": _LONG},
    "trial_purchases": {**_TRIAL_COLUMNS, "revenue_eur": _LONG},
    "audience_members": {"user_id": _TEXT, "audience": _TEXT},
    "audience_settings": {
        "setting_id": _LONG,
        "audience": _TEXT,
        "valid_from": _DATE,
        "control_share": pa.float64(),
        "reshuffle_date": _DATE,
        "salt": _LONG,
    },
    "campaign_groups": {"group_name": _TEXT, "campaign_id": _LONG},
    "report_runs": {
        "run_id": _LONG,
        "customer_name": _TEXT,
        "audiences": pa.list_(_TEXT),
        "revenue_event": _TEXT,
        "first_date": _DATE,
        "last_date": _DATE,
        "outcome_first_date": _DATE,
        "outcome_last_date": _DATE,
        "group_names": pa.list_(_TEXT),
        "per_campaign_results": _FLAG,
        "use_converters_for_significance": _FLAG,
        "use_deduplication": _FLAG,
    },
}

BASE_TIME = datetime(2020, 9, 10, tzinfo=UTC)
FILE_DAYS = [date(2020, 9, day) for day in (6, 10, 13, 14, 23)]
MISSING_DAY = date(2020, 9, 8)
AUDIENCES = ["plain", "plain", "007", "", "_a b+c/é=[1]*%20:'${x}'"]
CAMPAIGNS = [1, 1, 2, 2, 3, 4, -5, 2**40, None]
GROUPS = ["total", "North", "north", 'Vidéo, "premium"', "", " padded ", "two\nlines"]
OTHER_EVENTS = [
    "app_open",
    "view_item",
    "add_to_cart",
    "subscribe",
    "Purchase",
    "",
    None,
]
EVENTS = ["purchase"] * 8 + OTHER_EVENTS
AMOUNTS = [*[5 * EURO] * 4, 7 * EURO, 990_000, 0, -5 * EURO, 10**13, None]
HOT_DEVICE_ID = make_device_id(1)
EDGE_CASE_VALID_IDS = [
    make_device_id(2)[:-1] + " ",
    " " + make_device_id(2)[1:],
    make_device_id(3)[:-1] + "🍂",
    make_device_id(4)[:-4] + '",\\x',
    make_device_id(5)[:-1] + "A",
    make_device_id(5)[:-1] + "a",
    "#" + " " * 35,
]
INVALID_IDS = [None, "", "unknown", make_device_id(6) + " ", "x" * 300]
HEADERS = {
    "marks_and_spend": [
        "ts,user_id,ab_test_group,campaign_id,cost_eur,event_type",
        "note,event_type,user_id,ts,cost_eur,ab_test_group,campaign_id",
        "ab_test_group,ts,user_id,event_type",
    ],
    "attributions": [
        "ts,user_id,partner_event,revenue_eur",
        "user_id,note,partner_event,ts,appsflyer_deduplicated,revenue_eur",
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables not in ``tables`` are left empty."""
    for name, columns in COLUMNS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, EdgeCaseGenerator(seed).tables())


class EdgeCaseGenerator(random.Random):
    def tables(self, scale: float = 1) -> dict[str, list[dict]]:
        def generate_rows(make_row, count):
            return [make_row() for _ in range(int(count * scale))]

        files, lines = self.deliveries()
        tables = {
            "marks_and_spend": self.with_repeats(generate_rows(self.exposure, 700)),
            "attributions": self.with_repeats(generate_rows(self.app_event, 600)),
            "log_files": files,
            "log_lines": lines,
            "stored_marks_old": generate_rows(self.old_stored_exposure, 80),
            "stored_marks": generate_rows(self.stored_exposure, 120),
            "audience_members": generate_rows(self.member, 300),
            "audience_settings": [self.setting(setting_id) for setting_id in range(24)],
            "campaign_groups": self.group_entries(),
            "report_runs": [self.run(run_id) for run_id in range(-1, 6)],
            "spend_trials": self.with_repeats(generate_rows(self.trial, 200)),
            "trial_purchases": generate_rows(self.app_event, 300),
        }
        tables["audience_members"] += generate_rows(
            lambda: self.member() | {"audience": "dormant_90d"}, 20
        )
        even_split = {
            "audience": "dormant_90d",
            "control_share": 0.5,
            "reshuffle_date": None,
            "salt": 7,
        }
        tables["audience_settings"].append(
            self.setting(24) | even_split | {"valid_from": MISSING_DAY}
        )
        return tables | self.stored_outcomes(tables["attributions"])

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 8)

    def user(self):
        pools = (
            [HOT_DEVICE_ID],
            EDGE_CASE_VALID_IDS,
            INVALID_IDS,
            [make_device_id(self.randrange(10, 130))],
        )
        return self.choice(self.choices(pools, weights=(33, 10, 5, 52))[0])

    def moment(self):
        days = self.choice((-14, -7, -1, 0, 0, 0, 1, 7, 14, 28))
        seconds = self.choice((-1, 0, 0, 0.9, 1, 59, 60, 61, 121.5, 3600))
        return BASE_TIME + timedelta(seconds=days * DAY + seconds)

    def sometimes(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def member(self):
        return {"user_id": self.user(), "audience": self.choice(AUDIENCES)}

    def logged(self):
        time_fields = {
            "ts": self.sometimes(self.moment(), None),
            "file_day": self.choice(FILE_DAYS),
        }
        return self.member() | time_fields

    def exposure(self):
        row = self.logged()
        arm = "test"
        if row["user_id"] != HOT_DEVICE_ID:
            arm = (
                "test"
                if xxhash.xxh32_intdigest(row["user_id"] or "") % 3
                else "control"
            )
            arm = self.sometimes(arm, "test", "control", "control", "Test", None)
        return row | {
            "ab_test_group": arm,
            "campaign_id": self.sometimes(self.choice(CAMPAIGNS), *range(10, 20)),
            "cost_eur": self.choice((None, 0, -300, 250_000, 2 * EURO)),
            "event_type": self.choice(
                (*["mark"] * 5, *["buying_conversion"] * 3, "mark ", None)
            ),
        }

    def app_event(self):
        return self.logged() | {
            "partner_event": self.choice(EVENTS),
            "revenue_eur": self.choice(AMOUNTS),
            "appsflyer_deduplicated": self.choice((True, False, False, None)),
        }

    def old_stored_exposure(self):
        row = self.exposure()
        return row | {
            "ts": row["ts"] and self.as_text(row["ts"]),
            "campaign_name": "stray",
        }

    def stored_exposure(self):
        row = self.exposure()
        digest = xxhash.xxh64_digest(row["user_id"] or "")
        return row | {
            "ts": int(self.moment().timestamp()),
            "user_hash": int.from_bytes(digest, signed=True),
            "ab_test_group": row["ab_test_group"] == "test",
        }

    def stored_outcomes(self, events):
        """Split three days of events across four schemas, deliberately corrupting the last day."""
        rows_by_table = {
            name: [] for name in COLUMNS if name.startswith("stored_outcomes")
        }
        spurious_events = [
            self.app_event() | {"file_day": day}
            for day in (FILE_DAYS[3], MISSING_DAY) * 15
        ]
        for row in events + spurious_events:
            is_dropped = row["file_day"] == FILE_DAYS[3] and self.random() < 0.3
            if (
                is_dropped
                or row["file_day"] in FILE_DAYS[2::2]
                or row["partner_event"] is None
            ):
                continue
            row = row | {"revenue_event": row["partner_event"], "sdk_version": "stray"}
            suffix = "_noflag" if row["appsflyer_deduplicated"] is None else ""
            if row["ts"] and row["user_id"] and self.random() < 0.5:
                user_hash = int.from_bytes(
                    xxhash.xxh64_digest(row["user_id"]), signed=True
                )
                compact_fields = {
                    "ts": int(row["ts"].timestamp()),
                    "user_hash": user_hash,
                }
                rows_by_table[f"stored_outcomes{suffix}"].append(row | compact_fields)
            else:
                legacy_fields = {"ts": row["ts"] and row["ts"].isoformat()}
                rows_by_table[f"stored_outcomes_old{suffix}"].append(
                    row | legacy_fields
                )
        return rows_by_table

    def trial(self):
        amount = self.sometimes(self.choice((0, EURO, 4 * EURO)), None, -1)
        return self.logged() | {
            "campaign_id": self.choice(CAMPAIGNS),
            "spend_eur": amount,
        }

    def setting(self, setting_id):
        by_date = [
            (date(2020, 9, 1), None),
            (date(2020, 9, 15), None),
            (date(1969, 1, 1), None),
        ]
        by_salt = [
            (None, salt) for salt in (0, 42, 1598918400 * 10**9, 2**63 - 1, -7, None)
        ]
        reshuffle_date, salt = self.choice([*by_date, *by_salt, (date(2020, 9, 1), 1)])
        return {
            "setting_id": setting_id,
            "audience": self.choice([*AUDIENCES, "without members"]),
            "valid_from": BASE_TIME.date() + timedelta(self.choice((-7, 0, 0, 1, 90))),
            "control_share": self.choice(
                (0.2, 0.2, 0.3, 0.5, 0.0, 1.0, 1.5, float("nan"), None)
            ),
            "reshuffle_date": reshuffle_date,
            "salt": salt,
        }

    def group_entries(self):
        entries = [(name, self.choice(CAMPAIGNS)) for name in GROUPS for _ in range(3)]
        entries += [("empty", None), ("never ran", 999)]
        return [
            {"group_name": name, "campaign_id": campaign} for name, campaign in entries
        ]

    def run(self, run_id):
        flags = (
            "per_campaign_results",
            "use_converters_for_significance",
            "use_deduplication",
        )
        return {
            "run_id": run_id,
            "customer_name": self.choice(("acme", "../a b")),
            "audiences": self.choices(
                [*AUDIENCES, "unknown", None], k=6 if run_id else 0
            ),
            "revenue_event": self.choice(
                ("purchase", "purchase", "purchase", "app_open", "")
            ),
            "first_date": self.choice(FILE_DAYS[:2]),
            "last_date": self.choice(FILE_DAYS),
            "outcome_first_date": self.choice((None, FILE_DAYS[0])),
            "outcome_last_date": self.choice((None, date.max)),
            "group_names": self.choice(
                (None, [], [*GROUPS, "North", "empty", "unknown", None])
            ),
            **{flag: self.choice((True, True, False, None)) for flag in flags},
        }

    def deliveries(self):
        files, lines = [], []
        for file_id in range(36):
            log_name = self.choice(list(HEADERS))
            header = self.choice(HEADERS[log_name])
            files.append(
                {
                    "file_id": file_id,
                    "audience": self.choice(AUDIENCES),
                    "log_name": self.sometimes(log_name, "another_log"),
                    "file_day": self.choice(FILE_DAYS[:3]),
                    "delivered_at": datetime(
                        2020, 9, self.choice((14, 15, 16)), tzinfo=UTC
                    ),
                    "header_text": header,
                }
            )
            make_row = (
                self.exposure if log_name == "marks_and_spend" else self.app_event
            )
            for _ in range(self.choice((0, 15, 30, 30))):
                text = self.line(header, make_row())
                lines.append(
                    {"line_id": -len(lines), "file_id": file_id, "line_text": text}
                )
        return files, lines

    def line(self, header, row):
        row["note"] = self.choice(
            ('says "hi", then \\ leaves', "two\nlines", "\r\n\n,\r")
        )
        fields = [
            self.quoted(self.as_text(row[column])) for column in header.split(",")
        ]
        return self.sometimes(",".join(fields), "", header, ",".join(fields[:-1]))

    def quoted(self, text):
        if not set(text) & set('",\\\r\n') and self.random() < 0.9:
            return text
        if self.random() < 0.3:
            return '"' + text.replace("\\", "\\\\").replace('"', '""') + '"'
        if self.random() < 0.3:
            return "".join("\\" * (char in '",\\\r\n') + char for char in text)
        escaped = (
            "\\" * (char in '"\\' or self.random() < 0.1) + char for char in text
        )
        return f'"{"".join(escaped)}"'

    def as_text(self, value):
        """Serialize a value as a log field, occasionally injecting a malformed value."""
        match value:
            case bool():
                return self.choice((str(value), str(value).lower(), str(value).upper()))
            case int():
                digits = f"{value}{self.choice(('', '.0'))}"
                return self.sometimes(digits, "tbd", "1.5", " 1", "9" * 20)
            case datetime():
                valid_timestamps = (
                    value.isoformat().replace("+00:00", "Z"),
                    value.replace(tzinfo=None).isoformat(
                        " ", self.choice(("auto", "minutes"))
                    ),
                    value.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
                )
                malformed_timestamps = ("pending", "2020", "2020-09-31T25:61:00Z")
                return self.sometimes(
                    self.choice(valid_timestamps), *malformed_timestamps
                )
        return value or ""
