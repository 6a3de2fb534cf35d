"""Small input tables that cover edge cases. All data, including the malformed text, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from portal_lake.sources.inputs import INPUT_SCHEMAS
from tests.helpers import PORTAL, make_arrow_table, descriptor

OTHER_PORTAL = "open [test]*{1}.example"

FIELDS = {
    "order": "bigint",
    "a.b `c`": "double",
    "date": "timestamp_ntz",
    "Flag": "boolean",
    "näme, full": "string",
}

VALID_TEXTS = {
    "bigint": [
        "1",
        " +7 ",
        "-9223372036854775808",
        "9007199254740993",
        "007",
        "NA",
        "",
        " null ",
    ],
    "double": ["1.5", ".5", "5.", "-1e-3", "2E+2", " 3 ", "NaN", "N/A", "-0.0"],
    "timestamp_ntz": [
        "2024-03-10 02:30:00",
        "2020-02-29",
        "0001-01-01T00:00:00.000001",
        "1582-10-10",
        "NULL",
    ],
    "boolean": ["true", "FALSE", " 1", "0", ""],
    "string": [
        *("", "NA", " padded ", 'say "hi"', "a,b", "two\nlines"),
        *("cr\r\nlf", "lone\rcr", "back\\", "日本😀", "\ufeffx", "ﬁ"),
    ],
}
INVALID_TEXTS = [
    "3.0x",
    "1,204.5",
    "2021-02-30",
    "1e999",
    "Infinity",
    "\t1",
    "١",
    "2020-01-01T24:00:00",
    "yes",
    "1\n",
]

# DST starts on this date in the test session's time zone, so clocks skip from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 10, 1, 30)


def write_tables(output_dir: Path, tables: dict[str, list]) -> Path:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "datasets": _make_datasets(),
        "descriptor_fetches": _with_duplicates(rng, _make_fetches(rng)),
        "api_pages": _with_duplicates(rng, _make_responses(rng)),
        "stage_files": _make_stage_files(rng),
        "portal_records": _with_duplicates(rng, _make_records(rng)),
        "record_changes": _with_duplicates(rng, _make_changes(rng)),
        "indicator_rows": _make_indicators(rng),
        "catalog_records": _make_catalog_records(rng),
        "run_log": _with_duplicates(rng, _make_run_log(rng)),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, num_steps: int = 6) -> datetime:
    return START_TIME + timedelta(minutes=30 * rng.randrange(num_steps))


def _make_datasets() -> list[tuple]:
    overrides = [
        ("order", "boolean"),
        ("order", "string"),
        ("order", "int"),
        ("gone", "double"),
        (None, None),
        None,
    ]
    single_column_descriptor = descriptor(
        "one", {"only": "string"}, name=None, license={"name": ""}
    )
    default_schema_ids = (
        "clean",
        "1-digit",
        "ragged",
        "gappy",
        "no-pages",
        "only-empty",
        "odd-headers",
    )
    return [
        *(
            (dataset_id, PORTAL, None, None, None, descriptor(dataset_id, FIELDS))
            for dataset_id in default_schema_ids
        ),
        ("bad-order", PORTAL, "City", None, overrides, descriptor("bad-order", FIELDS)),
        ("one", OTHER_PORTAL, None, "other", [], single_column_descriptor),
        ("up", "..", None, None, None, descriptor("up", FIELDS)),
        ("..", PORTAL, None, None, None, descriptor("..", FIELDS)),
        ("a/b", PORTAL, None, None, None, descriptor("a/b", FIELDS)),
        (
            "twice",
            PORTAL,
            None,
            None,
            None,
            descriptor("twice", {"a": "string", "A": "string"}),
        ),
        ("nothing", PORTAL, None, None, None, None),
    ]


def _random_row(rng: random.Random) -> dict[str, str]:
    return {
        name: rng.choice(VALID_TEXTS[spark_type]) for name, spark_type in FIELDS.items()
    }


def _random_csv_rows(rng: random.Random, num_rows: int) -> list[list[str]]:
    header = rng.sample([*FIELDS, "extra", "ORDER"], rng.randint(5, 7))
    return [
        header,
        *(
            [_random_row(rng).get(name, "x") for name in header]
            for _ in range(num_rows)
        ),
    ]


def _make_responses(rng: random.Random) -> list[tuple]:
    responses = []

    def add_response(
        dataset_id: str,
        offset: int,
        page: str | list | None,
        status: int | None = 200,
        content_type: str = "",
    ) -> None:
        is_json = isinstance(page, str)
        requested_at = datetime(2024, 3, 30, 11) + timedelta(
            minutes=30 * rng.randrange(5)
        )
        if dataset_id == "unlisted":
            requested_at = _random_timestamp(rng)
        content_type = content_type or ("json" if is_json else "csv")
        elapsed_ms = rng.choice([None, 0, 250, 2_000_000_000])
        content = (page, None) if is_json else (None, page)
        responses.append(
            (
                len(responses),
                dataset_id,
                content_type,
                offset,
                4,
                status,
                requested_at,
                elapsed_ms,
                *content,
            )
        )

    for dataset_id in (
        "clean",
        "1-digit",
        "ragged",
        "bad-order",
        "unlisted",
        "a/b",
        "up",
    ):
        for offset in range(0, 40, 4):
            add_response(
                dataset_id,
                offset,
                rng.choice(['[{"order":"superseded"}]', "[{", [["order"], ["1"]]]),
            )
            sparse_records = [
                {
                    name: text
                    for name, text in _random_row(rng).items()
                    if rng.random() < 0.6
                }
                for _ in range(4)
            ]
            add_response(
                dataset_id,
                offset,
                (
                    json.dumps(sparse_records, indent=1)
                    if offset % 8
                    else _random_csv_rows(rng, 4)
                ),
            )
            add_response(
                dataset_id, offset, '{"error":true}', rng.choice([429, 500, None])
            )
        add_response(dataset_id, 44, rng.choice(["[]", [], [["order"]]]))
    mixed_type_page = '[{}, {"order":"x","order":5,"Flag":true,"date":null}, {"näme, full":{"z": [1, 2.5], "a":"é"}}]'
    add_response("clean", 40, mixed_type_page)
    add_response(
        "ragged",
        40,
        [
            ["order", "order", "Flag"],
            ["1", "2"],
            ["1", "2", "true", "surplus"],
            None,
            [],
        ],
    )
    add_response("bad-order", 40, '[{"order":"1.5"}]')
    add_response(
        "one",
        0,
        [
            ["only"],
            [""],
            [None],
            ["x"],
            ["x"],
            *([text] for text in VALID_TEXTS["string"]),
        ],
    )
    add_response("one", 16, '[{}, {"only":""}]')
    add_response("only-empty", 0, "[]")
    add_response("odd-headers", 0, [["unknown"], ["1"]])
    add_response(
        "odd-headers",
        1,
        [[None, "", "order", "order"], ["a", "b", "1", "x"], ["a", "c", "1", "x"]],
    )
    add_response("odd-headers", 3, [None, ["1"]])
    pages_with_gaps = {
        3: "[{},{}]",
        4: "[{},{},{},{},{}]",
        5: "[{}]",
        9: "[1]",
        12: "[{}] x",
        13: "[null]",
    }
    for offset, page in pages_with_gaps.items():
        add_response("gappy", offset, page)
    add_response("gappy", 15, None)
    add_response("gappy", 16, "[{}]", content_type="xml")
    add_response("gappy", 20, "[{}]")
    add_response("gappy", 21, None, 503)
    add_response("gappy", 30, None, None)
    return responses


def _make_stage_files(rng: random.Random) -> list[tuple]:
    files = {}
    for dataset_id in (
        "clean",
        "1-digit",
        "ragged",
        "bad-order",
        "unlisted",
        "twice",
        "gappy",
    ):
        for part in range(6):
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            ).writerows(_random_csv_rows(rng, part))
            encoding = rng.choice(["utf-8", "utf-8-sig"])
            files[f"stage/{dataset_id}/PART-{part:03d}.csv"] = buffer.getvalue().encode(
                encoding
            )
        files[f"stage/{dataset_id}/metadata.json"] = descriptor(
            dataset_id, FIELDS
        ).encode()
    files |= {
        "stage/clean/_hidden name #1 %20 a=b.csv": (
            b'\n\r\norder,"n\xc3\xa4me, full"\n\n1,a"b\n2,"a"b\n3,"never\nclosed,'
        ),
        "stage/clean/.csv": b"order,order\n1,x\n,",
        "stage/clean/empty.csv": b"",
        "stage/clean/blank.csv": b"\n\n",
        "stage/clean/binary.csv": b"order\n\xff\xfe",
        "stage/clean/wide.csv": "order\n1\n".encode("utf-16"),
        "stage/clean/spaced.csv": b" order\n1\n",
        "stage/clean/UPPER.CSV": b"order\nx\n",
        "stage/clean/deep/PART-000.csv": b"order\nx\n",
        "stage/ragged/short.csv": b"order,Flag\n1\nx,true,surplus\n \n",
        "stage/bad-order/bad.csv": "order\n".encode()
        + "".join(f'"{text}"\n' for text in INVALID_TEXTS).encode(),
        "stage/bad-order/metadata.json": descriptor(
            "bad-order", {"order": "string"}
        ).encode(),
        "stage/one/PART-000.csv": b'only\n""\n\nx\n""',
        "stage/one/metadata.json": b"",
        "stage/1-digit/metadata.json": b'{"id": "1-digit"} trailing',
        "stage/ragged/metadata.json": b"\xef\xbb\xbf{}",
        "stage/no-columns/metadata.json": b'{\n "id": 7, "columns": {"a": 1}\n}\n',
        "stage/listy/metadata.json": b"[{}]",
        "stage//PART-000.csv": b"order\n1\n",
        "stage/loose.csv": b"order\n1\n",
        "elsewhere/clean/PART-000.csv": b"order\n1\n",
    }
    age_hours = {
        "stage/listy/metadata.json": 720,
        "stage/no-columns/metadata.json": 720.001,
    }
    return [
        (key, datetime(2024, 3, 31) - timedelta(hours=age_hours.get(key, 0)), data)
        for key, data in files.items()
    ]


def _make_fetches(rng: random.Random) -> list[tuple]:
    samples = [
        [],
        None,
        {},
        "[]",
        *([{"item": item}] for item in (2, " -3 ", 2.5, "2e3")),
        [{}],
        [7],
        [None],
    ]
    numeric_columns = [
        {"fieldName": f"n{n}", "dataTypeName": "number", "cachedContents": {"top": top}}
        for n, top in enumerate(samples)
    ]
    duplicate_column = {"fieldName": "n0", "dataTypeName": "Number"}
    malformed_columns = [
        7,
        None,
        [],
        {"dataTypeName": "date"},
        duplicate_column,
        {"fieldName": ""},
    ]
    malformed_members = {
        "license": ["x"],
        "publicationDate": "1",
        "columns": {},
        "description": " ",
        "tags": 7,
    }
    mixed_type_members = {"s": "[1]", "t": "true", "n": -1.5, "z": None, "o": {}}
    responses = [
        ("samples", descriptor("samples", columns=numeric_columns)),
        (
            "odd-columns",
            descriptor(
                "odd-columns", columns=[*numeric_columns[:2], *malformed_columns]
            ),
        ),
        ("odd-members", descriptor("odd-members", **malformed_members)),
        (
            "kinds",
            descriptor(
                "kinds", publicationDate=1.0, rowsUpdatedAt=10**13, **mixed_type_members
            ),
        ),
        (
            "repeats",
            '{"id":"repeats","name":"first","k":{"a":1,"a":2},"k":{"b":[],"b":0},"\\u00e9\\"":"\\\\"}',
        ),
        ("..", descriptor("..", FIELDS)),
        ("Upper", descriptor("Upper", FIELDS, publicationDate=-62135596800)),
        *(("never", raw_json) for raw_json in (None, "", "null", "[]", "{}")),
        *(
            ("never", raw_json)
            for raw_json in ('{"id":"never"', '{"id":"never"}}', "{'id':'never'}")
        ),
    ]
    fetches = [
        (PORTAL, dataset_id, _random_timestamp(rng), raw_json)
        for dataset_id, raw_json in responses
    ]
    column_names = [*FIELDS, "ORDER", "x", "y", "z"]
    for _ in range(220):
        dataset_index = rng.choice([0, rng.randrange(45), rng.randrange(45)])
        parent_id = rng.choice(
            [
                None,
                "absent",
                f"d{rng.randrange(45)}",
                *[f"d{dataset_index + 1}"] * 6,
                f"d{dataset_index - 3}",
            ]
        )
        sampled_columns = rng.sample(column_names, rng.randint(0, 8))
        raw_json = descriptor(
            f"d{dataset_index}",
            {
                name: FIELDS.get(name, rng.choice(["string", "double"]))
                for name in sampled_columns
            },
            name=rng.choice(["Water quality", "water-WATER inspection 2", "Noise"]),
            description=rng.choice([None, None, "", "Qualité de l'eau: quality"]),
            license=rng.choice([None, None, {"name": "ALL"}]),
            publicationDate=1710037800,
            rowsUpdatedAt=rng.choice([None, 1710034200, 1710037800]),
            modifyingViewUid=parent_id,
        )
        fetches.append(
            (
                rng.choice([PORTAL, PORTAL, OTHER_PORTAL]),
                f"d{dataset_index}",
                _random_timestamp(rng),
                raw_json,
            )
        )
    rng.shuffle(fetches)
    return [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]


def _random_record_json(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [
                None,
                "{}",
                "[]",
                '{"order":',
                '{"x":null}',
                '{"x":1} 2',
                '{"order":"1","order":null}',
            ]
        )
    record = _random_row(rng) | {
        "x": rng.choice([1, 2.5, True, {"k": [1]}, "05"]),
        "y": str(rng.randrange(40)),
    }
    if rng.random() < 0.2:
        record[rng.choice(list(FIELDS))] = rng.choice([*INVALID_TEXTS, "2.5"])
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _dataset_key_for_row(row_id: int) -> tuple[str, str]:
    return PORTAL, (
        "d0" if row_id % 3 == 0 else "absent" if row_id % 50 == 1 else f"d{row_id % 47}"
    )


def _make_records(rng: random.Random) -> list[tuple]:
    return [
        (
            row_id,
            *_dataset_key_for_row(row_id),
            _random_timestamp(rng),
            _random_record_json(rng),
        )
        for row_id in range(400)
    ]


def _make_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(150):
        row_id = rng.choice([3, 1, rng.randrange(385, 415)])
        is_deleted = rng.random() < 0.3
        timestamps = _random_timestamp(
            rng, 40 if row_id == 3 else 6
        ), _random_timestamp(rng)
        record = None if is_deleted else _random_record_json(rng)
        changes.append(
            (
                change_id - 9,
                *_dataset_key_for_row(row_id),
                row_id,
                is_deleted,
                *timestamps,
                record,
            )
        )
    return changes


def _make_indicators(rng: random.Random) -> list[dict]:
    malformed_points = [
        "POINT (180.1 0)",
        "POINT(1 2)",
        "POINT (1. 2)",
        "POINT (1 2)\n",
        None,
    ]
    points = ["POINT (-0.5 0.5)", "POINT (180 -90)", *malformed_points]
    values = [*map(str, range(8)), "1000", "-0.0", "2.5e0", " 3 ", None]
    release_timestamps = [
        *VALID_TEXTS["timestamp_ntz"][1:],
        "2022-12-31 23:59:59.999999",
    ] * 9 + ["2023-01-01"]
    return [
        {
            "row_id": row_id,
            "location_code": rng.choice([None, *(f"L{i}" for i in range(14))]),
            "location_name": rng.choice(
                [None, "Zeta", "alpha", "Écluse", "😀", "\uffff"]
            ),
            "report_year": rng.choice(
                [*map(str, range(2016, 2024)), " 2020 ", "2020.0", "NA", "-5"]
            ),
            "measure_id": rng.choice(["M01", "M01", "M01", "M02", "M12", "m01", None]),
            "data_value": rng.choice([*values, rng.choice(INVALID_TEXTS)]),
            "geolocation": rng.choice(points),
            "source_note": rng.choice(
                ["Table 12: a", "table 120", " Table 12", "Table 1", None]
            ),
            "released_at": rng.choice(release_timestamps),
            "is_final": rng.choice(VALID_TEXTS["boolean"]),
            "topic_name": rng.choice(VALID_TEXTS["string"]),
        }
        for row_id in rng.sample(range(-100, 5_000), 900)
    ]


def _make_catalog_records(rng: random.Random) -> list[tuple]:
    records = []
    for record_id in range(80):
        dataset_id = rng.choice(
            ["clean", "one", "d0", "d0", *(f"d{i}" for i in range(8))]
        )
        table_name = rng.choice([dataset_id, dataset_id, dataset_id.upper()])
        path = f"delta/{rng.choice([PORTAL, PORTAL, OTHER_PORTAL])}/{dataset_id}"
        labels = rng.choice(["Noise", None]), rng.choice([None, ""])
        pub_date = rng.choice([None, datetime(2024, 3, 10, 2, 30)])
        schema_name = rng.choice(["sdoh", "sdoh", "SDOH"])
        entry = (
            "PublicHealth",
            schema_name,
            table_name,
            *labels,
            path,
            "Unknown",
            pub_date,
        )
        records.append((record_id, *entry, _random_timestamp(rng)))
    return records


def _make_run_log(rng: random.Random) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "run_id": rng.randrange(3),
            "portal": rng.choice([PORTAL, OTHER_PORTAL]),
            "dataset_id": rng.choice(
                ["d0", "d0", "absent", f"d{rng.randrange(12)}", f"d{rng.randrange(12)}"]
            ),
            "step_name": rng.choice(
                ["describe", "stage", "stage", "publish", "register", "Publish"]
            ),
            "attempt": rng.randint(1, 2),
            "outcome": rng.choice(
                ["started", "succeeded", "succeeded", "failed", "unknown"]
            ),
            "logged_at": _random_timestamp(rng)
            + timedelta(microseconds=rng.choice([0, 0, 1, 1_999])),
            "rows_done": rng.choice([None, 10, 20, 500]),
            "error_text": rng.choice([None, "timeout", "disk full"]),
        }
        for log_id in range(900)
    ]
