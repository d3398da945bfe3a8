"""Generate small test warehouses. All people, addresses and malformed lines are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from keyfold.functions.dates import timestamp_to_partition
from keyfold.workforce.tables import SCHEMAS, get_input_path, get_schema

HEADER = "emp_id,full_name,dept_id,salary,hire_date"
TIMECARD_KEY = ["emp_id", "work_date", "shift_code"]
EMPLOYEE_IDS = [-5, 0, *range(1, 38), 2**62]

_EMPLOYEE_VALUES = {
    "full_name": [
        None,
        "",
        " Ana Bo ",
        "Bo, Ana",
        'Ana "Al" Bo',
        "René",
        "René",
        "\U0001f600",
        "～",
    ],
    "dept_id": [None, 1, 2, 3, 99],
    "job_grade": [None, 1, 2, 10],
    "emp_status": [None, "active", " LEFT ", "left", "left\t", "on_leave"],
    "salary": [
        None,
        Decimal("0.00"),
        Decimal("9.50"),
        Decimal("10.00"),
        Decimal("-1.25"),
        Decimal("9999999999.99"),
    ],
    "hire_date": [None, date(1500, 1, 1), date(2020, 2, 29)],
    "skills": [None, [], [None], ["a", None], [None, "a"], ["a"], [""]],
    "address": [None, {}, {"city": "x"}, {"postcode": "x"}],
    "notes": [None, "", r"\N", r"\\N", 'a "b",\r\nc\\', " \n", "null", "x" * 20_000],
}
_TIMECARD_VALUES = {
    "clock_in": [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ],
    "hours_worked": [
        None,
        Decimal("-1.00"),
        Decimal("0.00"),
        Decimal("7.50"),
        Decimal("8.00"),
        Decimal("8.01"),
    ],
    "approved": [None, False, True],
    "remark": [None, "", "late"],
}
_CSV_FIELDS = [
    ["", " 7", "-7", "7.0", "x", "٧", "9" * 19, "9" * 18, '"8"', "008", "emp_id"],
    ["", '""', " Ana ", '"Bo, Ana"', '"A ""B"" C"', '""""', 'A "B"', '"open', '"a" ']
    + ["a\\", '"a\\"', "a,b", "#", "a\r\nb"],
    ["", '""', "-1", "1 ", "9" * 19, '"12"'],
    ["", "1.", ".5", "1.234", "1e3", "9999999999.99", "10000000000", '"1.5"'],
    ["", "2023-02-29", "2024-02-29", "2024-1-01", "1582-10-10", "0000-01-01"]
    + [f"2024-01-01{suffix}" for suffix in (" ", "T00", "\r")],
]


def write_warehouse(output_dir, tables):
    """Write each table's records to Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(get_schema(name))
        )
        pq.write_table(arrow_table, get_input_path(str(output_dir), name))
    return str(output_dir)


def make_edge_case_tables(seed):
    """Generate low-cardinality tables so that nulls, duplicates, ties and boundary values occur together."""
    rng = random.Random(seed)
    days = [(1, 1), (1, 20), (2, 15), (3, 1), (3, 12), (3, 15), (4, 1)]
    timestamps = [
        999,
        1000,
        *(
            _epoch_millis(month, day) + offset
            for month, day in days
            for offset in (-1, 0, 1, 2)
        ),
    ]
    employees = _history(rng, timestamps, _make_employee, 260)
    timecards = _history(rng, timestamps, _make_timecard, 260)
    batches = _make_batches(rng, timestamps)
    return {
        "employee_history": employees,
        "employee_index": _make_index(rng, employees, ["emp_id"], timestamps),
        "timecard_history": timecards,
        "timecard_index": _make_index(rng, timecards, TIMECARD_KEY, timestamps),
        "ingest_batches": batches,
        "employee_feed": _assign_random_row_ids(
            rng, _make_feed(rng, batches, _make_employee, ["emp_id"])
        ),
        "employee_deletes": [
            _random_record(rng, emp_id=[None, 77, *EMPLOYEE_IDS], batch_id=range(20))
            for _ in range(25)
        ],
        "employee_extract": _make_extract(rng, employees),
        "employee_csv": _make_csv_lines(rng),
        "timecard_feed": _make_feed(rng, batches, _make_timecard, TIMECARD_KEY),
        "badge_changes": badge_changes(rng, 300),
        "departments": [
            {"dept_id": id, "division": division}
            for id, division in enumerate(["n", "n", None, "N"])
        ],
        "timecard_edits": [
            row | {"event_timestamp": max(timestamps) + row["batch_id"] - 1}
            for row in _make_feed(
                rng, [{"batch_id": id} for id in range(8)], _make_timecard, TIMECARD_KEY
            )
        ],
    }


def badge_changes(chance, count):
    """Generate badge changes at 15-minute intervals spanning midnight and a DST transition, including duplicates."""
    changes = []
    for change_id in chance.sample(range(10 * count), count):
        event_time = datetime(2024, 3, 9, 20) + timedelta(
            minutes=15 * chance.randrange(130), seconds=chance.random() < 0.2
        )
        delay_seconds = chance.choice([-0.0005, 1, 3600, 3600.000001, 86_400, 400_000])
        changes.append(
            _random_record(
                chance,
                change_id=[change_id],
                badge_code=[None, "", "a", "A ", "B", "C", "A", "A", "A"],
                change_mode=[
                    None,
                    "other",
                    " update",
                    "update",
                    "update",
                    "UPDATE",
                    "Update",
                    "delete",
                    "Delete",
                ],
                changed_at=[None, *[event_time] * 9],
                received_at=[event_time + timedelta(seconds=delay_seconds)],
                emp_id=[None, 77, *EMPLOYEE_IDS],
                site_code=[None, "S1", "s1"],
                access_level=[None, 1],
                detail=[None, "{}"],
            )
        )
    return changes + chance.choices(changes, k=count // 5)


def _random_record(chance, **options):
    return {name: chance.choice(values) for name, values in options.items()}


def _epoch_millis(month, day):
    return int(datetime(2024, month, day, tzinfo=UTC).timestamp() * 1000)


def _make_employee(chance):
    emails = [
        None,
        "",
        " ",
        "Unknown@staff.example ",
        *(f"{name}{chance.randrange(400)}@x" for name in "Éé"),
    ]
    ids = [None, *EMPLOYEE_IDS]
    return _random_record(
        chance,
        emp_id=[*ids, *[1] * 12],
        email=emails,
        manager_id=[*ids, 77],
        **_EMPLOYEE_VALUES,
    )


def _make_timecard(chance):
    days = [
        date(1969, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 3, 10),
        date(2024, 3, 11),
    ]
    return _random_record(
        chance,
        emp_id=[None, 77, 1, 1, 1, *range(2, 7)],
        work_date=[None, *days * 3],
        shift_code=[None, *["D1", "d1", "D1 "] * 4],
        **_TIMECARD_VALUES,
    )


def _make_version(chance, timestamps):
    timestamp = chance.choice(timestamps)
    day = timestamp_to_partition(timestamp or 0)
    partitions = [*[day] * 20, f"{day}_17", "20240101", "00000001", "a b/%2F=é*{x,y}"]
    return {
        "event_timestamp": timestamp,
        "partition_date_folder": chance.choice(partitions),
    }


def _history(chance, timestamps, make_row, count):
    history = []
    for _ in range(count):
        row = make_row(chance) | _make_version(chance, [None, *timestamps])
        key = {
            name: row[name]
            for name in ("emp_id", "work_date", "shift_code")
            if name in row
        }
        resent = row | _make_version(chance, timestamps)
        copied = row | _make_version(chance, [row["event_timestamp"]])
        conflicting = row | make_row(chance) | key
        history += [
            row,
            *chance.sample(
                [row, resent, copied, conflicting], chance.choice([0, 0, 1, 2])
            ),
        ]
    return history


def _make_index(chance, history, keys, timestamps):
    rows_by_key = {
        tuple(row[key] for key in keys): row
        for row in history
        if row["event_timestamp"] is not None
    }
    entries = [row for row in rows_by_key.values() if chance.random() < 0.85]
    return [
        row | _make_version(chance, timestamps) if chance.random() < 0.15 else row
        for row in entries
    ]


def _make_extract(chance, history):
    last_rows = {row["emp_id"]: row for row in history if row["emp_id"] is not None} | {
        500: {"emp_id": 500}
    }
    sampled_rows = [row for row in last_rows.values() if chance.random() < 0.85]
    changes = [
        {},
        {},
        *({name: _EMPLOYEE_VALUES[name]} for name in ("skills", "address", "notes")),
    ]
    return [
        row | _random_record(chance, **chance.choice(changes)) for row in sampled_rows
    ]


def _make_batches(chance, timestamps):
    modes = [
        "update",
        "update",
        "UPDATE",
        "Update",
        "update",
        "Delete",
        "delete",
        "APPEND",
        "update ",
    ]
    return [
        _random_record(
            chance,
            batch_id=[batch_id],
            target_table=["employee", "employee", "timecard"],
            batch_mode=modes,
        )
        | _make_version(
            chance,
            [
                chance.choice(timestamps),
                max(timestamps),
                *[max(timestamps) + batch_id // 3] * 3,
            ],
        )
        for batch_id in chance.sample(range(20), 20)
    ]


def _make_feed(chance, batches, make_row, keys):
    feed = []
    for batch_id in [99, *(batch["batch_id"] for batch in batches)]:
        batch = [
            make_row(chance) | {"batch_id": batch_id}
            for _ in range(chance.choice([0, *[25] * 7]))
        ]
        if chance.random() < 0.85:
            batch = [row for row in batch if all(row[key] is not None for key in keys)]
        deduplicated_rows = list(
            {tuple(row[key] for key in keys): row for row in batch}.values()
        )
        feed += deduplicated_rows if chance.random() < 0.8 else batch + batch[:2]
    return feed


def _assign_random_row_ids(chance, feed):
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(feed, chance.sample(range(len(feed)), len(feed)))
    ]


def _make_csv_lines(chance):
    invalid_headers = ["", f"{HEADER},", f'"emp_id",{HEADER}', "Event_Timestamp", None]
    headers = [HEADER, HEADER.upper().replace(",", " , "), *invalid_headers]
    lines = []
    for file_id, header in enumerate(headers):
        raw_lines = [
            header,
            "",
            HEADER,
            "1,2,3",
            ",,,,",
            f'{900 + file_id},"{"a, " * 30_000}",,,',
        ]
        for _ in range(150 if file_id < 2 else 2):
            valid_fields = [
                str(chance.randrange(600)),
                "Ana",
                "1",
                "10.5",
                "2024-01-31",
            ]
            raw_lines.append(
                ",".join(
                    chance.choice([*edge_cases, *[text] * 18])
                    for text, edge_cases in zip(valid_fields, _CSV_FIELDS)
                )
            )
        numbered_lines = [
            (line_no, text)
            for line_no, text in enumerate(raw_lines, 1)
            if text is not None
        ]
        lines += [
            {"file_id": file_id, "line_no": line_no, "raw_line": text}
            for line_no, text in numbered_lines
        ]
    return lines
