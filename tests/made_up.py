"""Small synthetic test inputs covering edge cases. All content, valid or corrupt, is generated for the tests."""

import gzip
import hashlib
import io
import json
import random
import tarfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.schema import (
    INVENTOR_FIELDS,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    STORED_SCHEMA,
    STRING_FIELDS,
)

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
RECORD_ARROW_SCHEMA = to_arrow_schema(RECORD_SCHEMA)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "file_bytes": pa.binary(),
    }
)
SCHEMAS = {
    "applications": to_arrow_schema(STORED_SCHEMA),
    "raw_files": _FILES_SCHEMA,
    "dataset_files": _FILES_SCHEMA,
    "file_deliveries": pa.schema(
        [("delivery_id", pa.int64()), *_FILES_SCHEMA, ("received_at", _TIMESTAMP_TYPE)]
    ),
    "year_archives": pa.schema(
        {
            "archive_path": pa.string(),
            "fetched_at": _TIMESTAMP_TYPE,
            "archive_bytes": pa.binary(),
        }
    ),
    "bucket_objects": pa.schema(
        {
            "object_key": pa.string(),
            "size_bytes": pa.int64(),
            "md5_hex": pa.string(),
            "uploaded_at": _TIMESTAMP_TYPE,
        }
    ),
}
SCHEMAS |= {"mirror_archives": SCHEMAS["year_archives"], "export_files": _FILES_SCHEMA}


def document(number="1", decision="ACCEPTED", **fields) -> bytes:
    return json.dumps(
        {"application_number": number, "decision": decision, **fields}
    ).encode()


def _make_accepted_document(members: bytes) -> bytes:
    return b'{"decision": "ACCEPTED", ' + members + b"}"


_INVENTOR = dict.fromkeys(INVENTOR_FIELDS, "x")

EDGE_CASE_DOCUMENTS = {
    "kept": {
        "plain": document(
            cpc_labels=["A"],
            inventor_list=[{"inventor_city": "X", "age": 3}],
            claims=[1],
        ),
        "white_space": b' \r\n\t{\n"decision"\n:\n"REJECTED"\n}\n ',
        "bad_utf8": _make_accepted_document(
            b'"title": "a\xff b\xed\xa0\x80 c\xe2\x82"'
        ),
        "repeated_decision": b'{"decision": "PENDING", "decision": "ACCEPTED"}',
        "repeated_fixes_type": _make_accepted_document(b'"title": 1, "title": "t"'),
        "repeated_null": _make_accepted_document(b'"title": "t", "title": null'),
        "repeated_in_inventor": _make_accepted_document(
            b'"inventor_list": [{"inventor_city": 1, "inventor_city": "c"}]'
        ),
        "escaped_name": b'{"\\u0064ecision": "\\u0041CCEPTED", "title": "\\ud83d\\ude00 \\u0000 \\/ \\""}',
        "other_case": _make_accepted_document(
            b'"Application_Number": "7", "TITLE": 5, "inventor_list": [{"Inventor_City": 1}]'
        ),
        "nulls": document(
            None,
            title=None,
            cpc_labels=[None, "a"],
            inventor_list=[None, {"inventor_city": None}],
        ),
        "empties": document(
            "",
            title="",
            cpc_labels=[],
            ipcr_labels=[""],
            inventor_list=[{}],
            claims=None,
        ),
        "unknown_values": document(
            "2", deep={"decision": 1, "x": [[{}], 1.5, -2e-7]}, big=10**30, **{"": True}
        ),
        "looks_like_json": document(
            "3", title="12", abstract='{"a": 1}', summary="null"
        ),
        "long_text": document("4", full_description="é" * 1_000_000),
    },
    "parse_error": {
        "empty": b"",
        "blank": b" \n",
        "cut_off": b'{"decision": "ACCEPTED", "title": "a',
        "unclosed": b'{"decision": "ACCEPTED", "x": [1',
        "single_quotes": b"{'decision': 'ACCEPTED'}",
        "unquoted_name": b'{decision: "ACCEPTED"}',
        "trailing_text": document() + b" end",
        "trailing_comma": b'{"decision": "ACCEPTED",}',
        "comma_after": document() + b",",
        "two_objects": document() + b"\n" + document(),
        "two_with_comma": document() + b"," + document(),
        "closes_array": document() + b'],[{"x": 1}',
        "closes_all": document() + b"]}",
        "opens_member": document() + b'], "z": [{"x": 1}',
        "array": b"[" + document() + b"]",
        "null": b"null",
        "string": b'"ACCEPTED"',
        "empty_string": b'""',
        "number": b"1",
        "byte_order_mark": b"\xef\xbb\xbf" + document(),
        "utf16": document().decode().encode("utf-16"),
        "nan": _make_accepted_document(b'"x": NaN'),
        "nan_in_field": _make_accepted_document(b'"title": NaN'),
        "infinity": _make_accepted_document(b'"x": [-Infinity]'),
        "leading_zero": _make_accepted_document(b'"x": 01'),
        "comment": _make_accepted_document(b'/* c */ "x": 1'),
        "line_break_in_unknown": _make_accepted_document(b'"x": "a\nb"'),
        "line_break_in_field": _make_accepted_document(b'"title": "a\nb"'),
        "line_break_for_quote": b'{"title": "a\n, "decision": "ACCEPTED"}',
        "bad_escape": _make_accepted_document(b'"x": "\\q"'),
        "bad_escape_in_field": _make_accepted_document(b'"cpc_labels": ["\\u12"]'),
        "form_feed": b"\x0c" + document(),
    },
    "decision": {
        "pending": document(decision="PENDING"),
        "pending_and_mistyped": document(5, "PENDING", title=[]),
        "continuation": document(decision="CONT-ACCEPTED"),
        "lower_case": document(decision="accepted"),
        "padded": document(decision="REJECTED "),
        "blank_decision": document(decision=""),
        "null_decision": document(decision=None),
        "numeric_decision": document(decision=5),
        "listed_decision": document(decision=["ACCEPTED"]),
        "no_members": b"{}",
        "nested_decision": b'{"history": {"decision": "ACCEPTED"}, "Decision": "ACCEPTED"}',
    },
    "type_error": {
        "numeric_number": document(12),
        "float_title": document(title=1.5, summary=1e300),
        "object_title": document(title={"a": 1}),
        "listed_title": document(title=["a"]),
        "boolean_date": document(abandon_date=False),
        "string_for_list": document(cpc_labels="x", ipcr_labels="[]"),
        "object_for_list": document(inventor_list={"inventor_city": "X"}),
        "mixed_list": document(cpc_labels=["a", 3, None]),
        "nested_list": document(ipcr_labels=[["a"]]),
        "numeric_city": document(inventor_list=[{}, {"inventor_city": 4}]),
        "one_of_two_inventors": document(
            inventor_list=[_INVENTOR, _INVENTOR | {"inventor_state": True}]
        ),
        "string_among_inventors": document(inventor_list=[_INVENTOR, "b"]),
        "string_inventor": document(inventor_list=[{}, "b"]),
        "listed_inventor": document(inventor_list=[[]]),
        "repeated_breaks_type": _make_accepted_document(b'"title": "t", "title": 1'),
    },
    "unreadable": {"gone": None},
}

# U+FF5E sorts before the emoji by code point but after it in UTF-16.
_TEXTS = [None, "", " ", "a", "A", "a ", "é", "\uff5e", "😀", 'q"\\\n\u2028', "x y z"]
_NUMBERS = [
    None,
    "",
    " 100000000",
    "100000000",
    "\uff5e",
    "😀",
    *["000000000"] * 12,
    *map(str, range(40)),
]
_DECISIONS = [
    None,
    "",
    "PENDING",
    "CONT-ACCEPTED",
    "accepted",
    *["ACCEPTED", "REJECTED"] * 6,
]
_DATES = [
    None,
    "",
    "20100230",
    "2010-01-05",
    "20100101\n",
    "18991231",
    "٢٠١٠٠١٠١",
    "19000101",
    "20120229",
    "20150101",
]
_LABELS = [
    None,
    "",
    "G",
    "g16m",
    " G16M",
    "😀16M2",
    "G16M202",
    "G16M300",
    "A01B100",
    "H04L900",
]
_YEARS = ["2004", "2017", "2018", "2018"]


def record(rng: random.Random) -> dict:
    def make_optional_list(make_item):
        return rng.choice(
            [None, *([make_item() for _ in range(size)] for size in (0, 1, 2, 4))]
        )

    def make_inventor():
        names = {"inventor_name_last": rng.choice([*_TEXTS, *map(str, range(150))])}
        return rng.choice(
            [
                None,
                *[{name: rng.choice(_TEXTS) for name in INVENTOR_FIELDS} | names] * 6,
            ]
        )

    fields = {
        name: rng.choice(_DATES if "date" in name else _TEXTS) for name in STRING_FIELDS
    }
    fields |= {
        name: rng.choice([None, "", *map(str, range(900))])
        for name in ("publication_number", "patent_number")
    }
    fields |= {
        name: rng.choice(_LABELS) for name in ("main_cpc_label", "main_ipcr_label")
    }
    fields |= {
        name: make_optional_list(lambda: rng.choice(_LABELS))
        for name in ("cpc_labels", "ipcr_labels")
    }
    fields |= {
        "application_number": rng.choice(_NUMBERS),
        "decision": rng.choice(_DECISIONS),
    }
    return fields | {"inventor_list": make_optional_list(make_inventor)}


def make_stored_record(number="1", year="2018", decision="ACCEPTED", **fields) -> dict:
    null_record = dict.fromkeys(RECORD_FIELDS)
    return null_record | {
        "application_number": number,
        "decision": decision,
        **fields,
        "data_year": year,
    }


def make_file_row(path: str, content: bytes | None, hours: int = 0) -> dict:
    return {
        "file_path": path,
        "modified_at": START_TIME + timedelta(hours=hours),
        "file_bytes": content,
    }


def make_delivery(
    delivery_id: int,
    path: str,
    content: bytes | None,
    hours: int = 0,
    delay=timedelta(),
) -> dict:
    row = make_file_row(path, content, hours)
    return {
        "delivery_id": delivery_id,
        **row,
        "received_at": row["modified_at"] + delay,
    }


def tar(members, tar_format=tarfile.PAX_FORMAT) -> bytes:
    """Build an uncompressed tar archive. Member content is bytes (file), None (directory) or str (symlink target)."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members:
            header = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                header.size = len(content)
            else:
                header.type, header.linkname = (
                    (tarfile.SYMTYPE, content) if content else (tarfile.DIRTYPE, "")
                )
            archive.addfile(header, io.BytesIO(content) if header.isreg() else None)
    return buffer.getvalue()


def make_tar_gz(members, tar_format=tarfile.PAX_FORMAT) -> bytes:
    return gzip.compress(tar(members, tar_format))


def parquet(table: pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def _make_raw_files(rng):
    edge_cases = [
        (name, content)
        for group in EDGE_CASE_DOCUMENTS.values()
        for name, content in group.items()
    ]
    files = {f"2018/odd/{name}.json": content for name, content in edge_cases}
    path_templates = [
        "{}.json",
        "a/b/{}.json",
        "_{}.json",
        ".h/{}.json",
        "{} [é]%41+.json",
        "{}.JSON",
        "x.json/{}.txt",
    ]
    for i in range(200):
        path = f"{rng.choice(_YEARS)}/{rng.choice(path_templates).format(i)}"
        files[path] = json.dumps(
            record(rng) | {"claims": "c"}, ensure_ascii=i % 2
        ).encode()
    files |= {
        "2004/copy_a.json": document("77"),
        "2004/copy_b.json": document("77"),
        "2005/only_pending.json": document(decision="PENDING"),
        "2006/no_json.txt": document(),
        "007/leading_zeros.json": document(),
        "_a b+[c]%41=/odd_year.json": document(),
    }
    return [
        make_file_row(path, content, rng.randrange(3))
        for path, content in files.items()
    ]


def _make_deliveries(rng, files):
    paths = [row["file_path"] for row in files[::5]] + [
        f"2019/new{i}.json" for i in range(10)
    ]
    delays = [
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=40),
    ]
    contents = [row["file_bytes"] for row in files]
    rows = [
        make_delivery(
            delivery_id,
            rng.choice(paths),
            rng.choice(contents),
            rng.randrange(-1, 4),
            rng.choice(delays),
        )
        for delivery_id in range(150)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _make_archives(files):
    readable_files = [
        (row["file_path"], row["file_bytes"])
        for row in files
        if row["file_bytes"] is not None
    ]
    tar_bytes = tar([(f"2017/lost{i}.json", document(f"lost{i}")) for i in range(30)])
    gzip_bytes = gzip.compress(tar_bytes)
    archives = {
        "2018.1": make_tar_gz(
            [("2018", None), *readable_files[:120], ("2018/odd/gone.json", b"{}")],
            tarfile.GNU_FORMAT,
        ),
        "2018.2": make_tar_gz(
            [
                ("2018/odd/plain.json", document(decision="PENDING")),
                ("2018/twice.json", document("first")),
                ("2018/twice.json", document("second")),
                ("2018/link.json", "twice.json"),
                ("2018/../escape.json", document("up")),
                ("/2018/absolute.json", document("absolute")),
                ("2018/..dots..json", document("dots")),
                (f"2018/{'long' * 40}/é.json", document("long")),
            ]
        ),
        "2018.10": make_tar_gz([("2018/twice.json", document("loses"))]),
        "2016.folders": make_tar_gz([("2016", None)]),
        "2016.nothing": make_tar_gz([]),
        "2017.zero": b"",
        "2017.cut_gzip": gzip_bytes[:-30],
        "2017.bad_checksum": gzip_bytes[:-8] + bytes(4) + gzip_bytes[-4:],
        "2017.cut_in_member": gzip.compress(tar_bytes[:1550]),
        "2017.cut_between_members": gzip.compress(tar_bytes[:2048]),
        "2017.bad_header": gzip.compress(
            tar_bytes[:2048] + b"x" * 512 + tar_bytes[2560:]
        ),
        "2017.not_gzip": tar_bytes,
        "2017.not_tar": gzip.compress(b"<html>" * 200),
    }
    return [
        {
            "archive_path": f"data/{name}.tar.gz",
            "fetched_at": START_TIME,
            "archive_bytes": content,
        }
        for name, content in archives.items()
    ]


def _make_dataset_files(rng):
    def make_table(num_rows):
        return pa.Table.from_pylist(
            [record(rng) for _ in range(num_rows)], RECORD_ARROW_SCHEMA
        )

    def replace_column(table, name, values):
        return table.drop_columns(name).append_column(name, values)

    valid_parquet = parquet(make_table(9), row_group_size=4)
    base_table = make_table(3)
    binary_labels = pa.array([[b"\xc3\xa9", None], None, [b"\xff"]])
    files = {
        "2018.parquet/a.parquet": valid_parquet,
        "2018.parquet/copy.parquet": valid_parquet,
        "2018.parquet/_hidden [1]%41.parquet": parquet(
            make_table(2), compression="gzip"
        ),
        "2018.parquet/no_rows.parquet": parquet(make_table(0)),
        "2018.parquet/cut.parquet": valid_parquet[:-9],
        "2018.parquet/zero.parquet": b"",
        "2018.parquet/.a.parquet.crc": b"crc",
        "2018.parquet/b.PARQUET": valid_parquet,
        "2018.parquet/sub/a.parquet": valid_parquet,
        "2018.parquet/sub/b.parquet": valid_parquet,
        "2017.parquet/binary.parquet": parquet(
            replace_column(base_table, "cpc_labels", binary_labels)
        ),
        "2017.parquet/large.parquet": parquet(
            replace_column(
                base_table, "title", base_table["title"].cast(pa.large_string())
            )
        ),
        "2017.parquet/coded.parquet": parquet(
            replace_column(
                base_table, "decision", base_table["decision"].dictionary_encode()
            )
        ),
        "2017.parquet/fewer.parquet": parquet(
            base_table.drop_columns("inventor_list").rename_columns({"title": "Title"})
        ),
        "2017.parquet/foreign.parquet": parquet(pa.table({"x": [1, 2]})),
        "2016.parquet/broken.parquet": b"PAR1 not really PAR1",
        "notes/readme.txt": b"text",
        "loose.parquet": valid_parquet,
    }
    return [make_file_row(path, content) for path, content in files.items()]


def make_parquet_with_corrupt_pages(table: pa.Table) -> bytes:
    """Build a Parquet file with a valid footer and a last row group that cannot be decoded."""
    content = bytearray(parquet(table, row_group_size=len(table) // 3))
    page_offset = (
        pq.read_metadata(pa.BufferReader(content))
        .row_group(2)
        .column(0)
        .data_page_offset
    )
    content[page_offset : page_offset + 40] = b"\xff" * 40
    return bytes(content)


def _make_mirror_archives():
    members = [
        ("./2018/twice.json", document("mirrored")),
        ("2018//spelled.json", b"early"),
        ("2018/./spelled.json", b"late"),
        ("2018/both", b"a file"),
        ("2018/both/inner.json", b"in a folder"),
        (f"2018/{'é' * 130}.json", b"too long"),
    ]
    return [
        {
            "archive_path": "mirror/2018.1.tar.gz",
            "fetched_at": START_TIME,
            "archive_bytes": make_tar_gz(members),
        }
    ]


def _make_export_files(rng):
    def make_table(num_rows, description_bytes):
        records = [
            record(rng)
            | {"full_description": rng.randbytes(description_bytes // 2).hex()}
            for _ in range(num_rows)
        ]
        return pa.Table.from_pylist(records, RECORD_ARROW_SCHEMA)

    files = {
        f"many.parquet/{i}.parquet": parquet(make_table(1, 100)) for i in range(400)
    } | {
        "sized.parquet/fits.parquet": parquet(make_table(50, 2000)),
        "sized.parquet/oversized.parquet": parquet(make_table(90, 9000)),
        "sized.parquet/one_long_row.parquet": parquet(make_table(1, 400_000)),
        "sized.parquet/.reordered.parquet": parquet(
            make_table(2, 10).select(RECORD_ARROW_SCHEMA.names[::-1])
        ),
        "sized.parquet/pages.parquet": make_parquet_with_corrupt_pages(
            make_table(30, 10)
        ),
        "2018.parquet/copy.parquet": parquet(make_table(2, 10)),
    }
    return [make_file_row(path, content) for path, content in files.items()]


def _make_bucket_objects(files):
    def make_object_row(key, content, **overrides):
        metadata = {
            "size_bytes": len(content),
            "md5_hex": hashlib.md5(content).hexdigest(),
            "uploaded_at": START_TIME,
        }
        return {"object_key": key, **metadata, **overrides}

    faults = [{}, {"size_bytes": 1}, {"md5_hex": None}, {"md5_hex": "0" * 32}, {}] * 2
    rows = [
        make_object_row(f"processed/{row['file_path']}", row["file_bytes"], **fault)
        for row, fault in zip(files, faults)
    ]
    return rows + [
        make_object_row(
            "processed/2016.parquet/broken.parquet", b"PAR1 not really PAR1"
        ),
        make_object_row("processed/1999.parquet/left_over.parquet", b"x"),
        make_object_row("processed/2018.parquet/earlier.parquet", b"x"),
        make_object_row("processed/notes/earlier.parquet", b"x"),
        make_object_row("elsewhere/2017.parquet/binary.parquet", b"x"),
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    applications = [record(rng) | {"data_year": rng.choice(_YEARS)} for _ in range(200)]
    applications += applications[:15] + [
        *[make_stored_record("copy", "2001")] * 2,
        make_stored_record(
            "moved_null", "2001", cpc_labels=["a", None], inventor_list=[None]
        ),
        make_stored_record(
            "moved_null",
            "2002",
            cpc_labels=[None, "a"],
            inventor_list=[dict.fromkeys(INVENTOR_FIELDS)],
        ),
        make_stored_record("moved_value", "2002", title="a"),
        make_stored_record("moved_value", "2002", abstract="a"),
    ]
    raw_files = _make_raw_files(rng)
    dataset_files = _make_dataset_files(rng)
    return {
        "applications": applications,
        "raw_files": raw_files,
        "file_deliveries": _make_deliveries(rng, raw_files),
        "year_archives": _make_archives(raw_files),
        "dataset_files": dataset_files,
        "bucket_objects": _make_bucket_objects(dataset_files),
        "mirror_archives": _make_mirror_archives(),
        "export_files": _make_export_files(rng),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_files_df(spark, files: dict[str, bytes | None]):
    return make_df(
        spark,
        "raw_files",
        [make_file_row(path, content) for path, content in files.items()],
    )


def write_tables(directory: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def write_tree(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)
