"""Plain Python reference implementations that compute the expected result of each query."""

import gzip
import hashlib
import io
import json
import posixpath
import tarfile
import zlib
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from docketry.schema import INVENTOR_FIELDS, RECORD_FIELDS

FINAL_DECISIONS = ("ACCEPTED", "REJECTED")
BULKY_FIELDS = {"claims", "background"}
LABEL_FIELDS = ("cpc_labels", "ipcr_labels")
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def groups(rows, key):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[key(row)].append(row)
    return rows_by_key


def select_fields(row, *names):
    return {name: row.get(name) for name in names}


def parse_json_object(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            (content or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_text(value):
    return value is None or isinstance(value, str)


def text_or_none(value):
    return value if is_text(value) else None


def is_well_typed(name, value):
    def is_inventor(item):
        return (
            item is None
            or isinstance(item, dict)
            and all(is_text(item.get(field)) for field in INVENTOR_FIELDS)
        )

    if value is None or name not in (*LABEL_FIELDS, "inventor_list"):
        return is_text(value)
    return isinstance(value, list) and all(
        map(is_text if name in LABEL_FIELDS else is_inventor, value)
    )


def status(content):
    parsed = parse_json_object(content)
    if parsed is None:
        return "unreadable" if content is None else "parse_error"
    if parsed.get("decision") not in FINAL_DECISIONS:
        return "decision"
    return (
        "kept"
        if all(is_well_typed(name, parsed.get(name)) for name in RECORD_FIELDS)
        else "type_error"
    )


def year_of(row):
    return row["file_path"].split("/")[0]


def json_files(files):
    return [row for row in files if row["file_path"].endswith(".json")]


def documents(folder):
    parsed = (
        (row, parse_json_object(row["file_bytes"]))
        for row in json_files(table(folder, "raw_files"))
    )
    return [(row, doc) for row, doc in parsed if doc is not None]


def kept(files):
    """Return the files with status "kept" in path order, each merged with its parsed record and year."""
    valid_rows = []
    for row in sorted(json_files(files), key=lambda row: row["file_path"]):
        if status(row["file_bytes"]) == "kept":
            record = select_fields(parse_json_object(row["file_bytes"]), *RECORD_FIELDS)
            if record["inventor_list"]:
                inventors = record["inventor_list"]
                record["inventor_list"] = [
                    None if item is None else select_fields(item, *INVENTOR_FIELDS)
                    for item in inventors
                ]
            valid_rows.append(row | record | {"data_year": year_of(row)})
    return valid_rows


def stored(row, *extra):
    return select_fields(row, *RECORD_FIELDS, "data_year", *extra)


def year_and_number(row):
    return row["data_year"], row["application_number"] or ""


def deduplicate_records(files):
    return [
        rows[0] | {"application_number": key[1]}
        for key, rows in groups(kept(files), year_and_number).items()
    ]


def filled(row):
    labels = {name: [label or "" for label in row[name] or []] for name in LABEL_FIELDS}
    inventors = [
        {field: (item or {}).get(field) or "" for field in INVENTOR_FIELDS}
        for item in row["inventor_list"] or []
    ]
    return (
        {name: value or "" for name, value in stored(row).items()}
        | labels
        | {"inventor_list": inventors}
    )


def get_latest_versions(versions):
    def recency_key(row):
        return row["modified_at"], "delivery_id" in row, row.get("delivery_id")

    return [
        max(rows, key=recency_key)
        for rows in groups(versions, lambda row: row["file_path"]).values()
    ]


def unpack_archive(archive):
    """Return (name, content) for each regular file in the archive, or None if the archive is corrupt."""
    try:
        tar_bytes = gzip.decompress(archive["archive_bytes"])
        tar = tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:")
        files = [
            (member.name, tar.extractfile(member).read())
            for member in tar.getmembers()
            if member.isreg()
        ]
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None
    return files if tar_bytes[tar.offset : tar.offset + 512] == bytes(512) else None


def archive_year(row):
    return row["archive_path"].split("/")[-1].split(".")[0]


def extracted(archives):
    files_by_path = {}
    for archive in sorted(archives, key=lambda row: row["archive_path"]):
        for name, content in unpack_archive(archive) or []:
            if not name.startswith("/") and ".." not in name.split("/"):
                files_by_path[name] = {
                    "file_path": name,
                    "archive_path": archive["archive_path"],
                    "file_bytes": content,
                }
    return list(files_by_path.values())


def data_files(folder):
    """Return (file row, Arrow table) for each data file. The table is None if the file is unreadable."""
    results = []
    for row in table(folder, "dataset_files"):
        if row["file_path"].count("/") == 1 and row["file_path"].endswith(".parquet"):
            try:
                results.append(
                    (row, pq.ParquetFile(io.BytesIO(row["file_bytes"])).read())
                )
            except (pa.ArrowInvalid, OSError):
                results.append((row, None))
    return results


def components(cliques):
    """Map each node to its connected component, given groups of directly connected nodes."""
    component_by_node = {}
    for clique in cliques:
        merged = set(clique).union(
            *(component_by_node.get(node, ()) for node in clique)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def run_summary(files):
    for year, rows in groups(files, year_of).items():
        scanned = len(json_files(rows))
        valid = len(kept(rows))
        written = len(deduplicate_records(rows))
        counts = {
            "scanned": scanned,
            "kept": valid,
            "filtered": scanned - valid,
            "written": written,
        }
        yield {"data_year": year, **counts, "duplicates_skipped": valid - written}


def decision_counts(rows):
    return {
        decision.lower(): sum(row["decision"] == decision for row in rows)
        for decision in FINAL_DECISIONS
    }


def build_extracted_tree(archives):
    """Return the last archive member per path, skipping names that are too long or conflict with a directory."""
    files_by_path = {}
    for archive in sorted(archives, key=lambda row: row["archive_path"]):
        for name, content in unpack_archive(archive) or []:
            if not name.startswith("/") and ".." not in name.split("/"):
                metadata = {
                    "size_bytes": len(content),
                    "sha256_hex": hashlib.sha256(content).hexdigest(),
                }
                source = {
                    "archive_path": archive["archive_path"],
                    "data_year": archive_year(archive),
                }
                files_by_path[posixpath.normpath(name)] = {
                    "file_path": name,
                    **source,
                    **metadata,
                }
    folders = {
        path[:end]
        for path in files_by_path
        for end, character in enumerate(path)
        if character == "/"
    }
    return [
        row
        for path, row in files_by_path.items()
        if path not in folders and max(map(len, path.encode().split(b"/"))) < 256
    ]


def extract_archives(folder):
    return build_extracted_tree(table(folder, "year_archives"))


def extract_with_mirror(folder):
    return build_extracted_tree(
        table(folder, "year_archives") + table(folder, "mirror_archives")
    )


def ingest_without_dedup(files):
    utf8_rows = (
        row
        for row in kept(files)
        if row["file_bytes"].decode(errors="ignore").encode() == row["file_bytes"]
    )
    return list(map(stored, utf8_rows))


def ingest_records(folder):
    return ingest_without_dedup(table(folder, "raw_files"))


def ingest_rerun(folder):
    deliveries = sorted(
        table(folder, "file_deliveries"), key=lambda row: row["delivery_id"]
    )
    sorted_versions = sorted(
        table(folder, "raw_files") + deliveries, key=lambda row: row["modified_at"]
    )
    corrected = ingest_without_dedup(
        {row["file_path"]: row for row in sorted_versions}.values()
    )
    replaced_years = {row["data_year"] for row in corrected}
    return corrected + [
        row for row in ingest_records(folder) if row["data_year"] not in replaced_years
    ]


def republish_dataset(folder):
    def is_superseded(key):
        return key.endswith(".parquet") and posixpath.dirname(key) in map(
            posixpath.dirname, uploads
        )

    uploads = {
        f"processed/{row['file_path']}": row["file_bytes"]
        for row, _ in data_files(folder)
    }
    existing = {row["object_key"]: row for row in table(folder, "bucket_objects")}
    for key, content in uploads.items():
        metadata = {
            "size_bytes": len(content),
            "md5_hex": hashlib.md5(content).hexdigest(),
        }
        yield {
            "object_key": key,
            "action": "replaced" if key in existing else "added",
            **metadata,
        }
    for key in existing.keys() - uploads.keys():
        metadata = select_fields(
            {} if is_superseded(key) else existing[key], "size_bytes", "md5_hex"
        )
        yield {
            "object_key": key,
            "action": "deleted" if is_superseded(key) else "untouched",
            **metadata,
        }


def ingest_to_object_store(folder):
    written = groups(ingest_records(folder), lambda row: row["data_year"])
    for year, files in groups(json_files(table(folder, "raw_files")), year_of).items():
        counts = {
            "files_scanned": len(files),
            "rows_written": len(written[year]),
            **decision_counts(written[year]),
        }
        yield {
            "data_year": year,
            "target_uri": f"s3://records.example/processed/{year}.parquet",
            **counts,
        }


def ingest_deduplicated(folder):
    return map(filled, deduplicate_records(table(folder, "raw_files")))


def ingest_run_summary(folder):
    return run_summary(table(folder, "raw_files"))


def archives_to_dataset(folder):
    return map(filled, deduplicate_records(extracted(table(folder, "year_archives"))))


def ingest_extracted_tree(folder):
    return run_summary(json_files(extracted(table(folder, "year_archives"))))


def ingest_profile_publish(folder):
    scanned = Counter(map(year_of, json_files(table(folder, "raw_files"))))
    for year, rows in groups(kept(table(folder, "raw_files")), year_of).items():
        id_counts = Counter(row["application_number"] for row in rows)
        dup_counts = [
            count
            for number, count in id_counts.items()
            if number is not None and count > 1
        ]
        totals = {
            "files_scanned": scanned[year],
            "rows_written": len(rows),
            "rows_published": len(rows),
        }
        id_stats = {
            "null_ids": id_counts[None],
            "duplicate_ids": len(dup_counts),
            "duplicate_rows": sum(dup_counts),
        }
        yield {"data_year": year, **totals, **decision_counts(rows), **id_stats}


def ingest_restart(folder):
    columns = (
        "data_year",
        "application_number",
        "publication_number",
        "title",
        "decision",
        "date_produced",
    )
    return [select_fields(row, *columns) for row in ingest_deduplicated(folder)]


def reload_year(folder):
    reloaded = [
        stored(row)
        for row in kept(table(folder, "raw_files"))
        if row["data_year"] == "2018"
    ]
    return reloaded + [
        row
        for row in table(folder, "applications")
        if not reloaded or row["data_year"] != "2018"
    ]


def upsert_applications(folder):
    updates = groups(
        kept(table(folder, "raw_files")), lambda row: row["application_number"]
    )
    updates = {
        number: rows
        for number, rows in updates.items()
        if number not in (None, "", "000000000")
    }
    existing_numbers = {
        row["application_number"] for row in table(folder, "applications")
    }
    for row in table(folder, "applications"):
        if row["application_number"] not in updates:
            yield row | {"merge_action": "untouched"}
    for number, rows in updates.items():
        latest = max(rows, key=lambda row: row["modified_at"])
        yield stored(latest) | {
            "merge_action": "replaced" if number in existing_numbers else "inserted"
        }


def append_new_applications(folder):
    existing_keys = set(map(year_and_number, table(folder, "applications")))
    new_rows = (
        row
        for row in deduplicate_records(table(folder, "raw_files"))
        if year_and_number(row) not in existing_keys
    )
    return [stored(row, "file_path") for row in new_rows]


def refresh_changed_files(folder):
    latest_files = get_latest_versions(
        table(folder, "raw_files") + table(folder, "file_deliveries")
    )
    columns = (
        "data_year",
        "application_number",
        "file_path",
        "delivery_id",
        "decision",
        "title",
    )
    return [select_fields(row, *columns) for row in deduplicate_records(latest_files)]


def check_published_dataset(folder):
    read_results = groups(data_files(folder), lambda pair: year_of(pair[0]))
    nested_files = (
        row for row in table(folder, "dataset_files") if "/" in row["file_path"]
    )
    for name, files in groups(nested_files, year_of).items():
        entries = sorted({row["file_path"].split("/")[1] for row in files})
        row_counts = [len(rows) for _, rows in read_results[name] if rows is not None]
        counts = {
            "data_files": len(read_results[name]),
            "unreadable_files": len(read_results[name]) - len(row_counts),
        }
        yield {
            "folder": name,
            "entries": len(entries),
            "first_entries": entries[:5],
            **counts,
            "row_count": sum(row_counts),
        }


def read_dataset_files(folder):
    def decode_label(label):
        return label.decode(errors="replace") if isinstance(label, bytes) else label

    for file, rows in data_files(folder):
        for row in rows.to_pylist() if rows is not None else []:
            labels = {
                name: list(map(decode_label, row[name]))
                for name in LABEL_FIELDS
                if row.get(name)
            }
            yield select_fields(row, *RECORD_FIELDS) | labels | select_fields(
                file, "file_path"
            )


def dataset_schema_drift(folder):
    metrics = (
        "row_count",
        "column_count",
        "missing_columns",
        "extra_columns",
        "retyped_columns",
    )
    for file, rows in data_files(folder):
        values = [None] * len(metrics)
        if rows is not None:
            actual, expected = set(rows.column_names), set(RECORD_FIELDS)
            retyped = (
                name
                for name in actual & expected
                if "string" not in str(rows[name].type)
            )
            values = [
                len(rows),
                len(actual),
                sorted(expected - actual),
                sorted(actual - expected),
                sorted(retyped),
            ]
        yield {
            "file_path": file["file_path"],
            "readable": rows is not None,
            **dict(zip(metrics, values)),
        }


def dataset_layout(folder):
    for name, files in groups(
        (file for file, rows in data_files(folder) if rows is not None), year_of
    ).items():
        footers = [pq.read_metadata(io.BytesIO(file["file_bytes"])) for file in files]
        row_counts = [footer.num_rows for footer in footers]
        total_bytes = sum(len(file["file_bytes"]) for file in files)
        yield {
            "folder": name,
            "files": len(files),
            "files_without_rows": row_counts.count(0),
            "row_groups": sum(footer.num_row_groups for footer in footers),
            "row_count": sum(row_counts),
            "most_rows_in_a_file": max(row_counts),
            "total_bytes": total_bytes,
            "files_needed": -(-total_bytes // 2**28),
        }


def compact_dataset(folder):
    records = groups(read_dataset_files(folder), year_of)
    for name, files in groups(
        data_files(folder), lambda pair: year_of(pair[0])
    ).items():
        skipped = sum(rows is None for _, rows in files)
        yield {
            "folder": name,
            "files_merged": len(files) - skipped,
            "files_skipped": skipped,
            "rows_written": len(records[name]),
            "rows_with_decision": sum(
                row["decision"] is not None for row in records[name]
            ),
            "cpc_entries": sum(len(row["cpc_labels"] or []) for row in records[name]),
            "description_chars": sum(
                len(row["full_description"] or "") for row in records[name]
            ),
        }


def file_status(folder):
    for row in json_files(table(folder, "raw_files")):
        doc = parse_json_object(row["file_bytes"]) or {}
        fields = {
            name: text_or_none(doc.get(name))
            for name in ("application_number", "decision")
        }
        yield {
            "file_path": row["file_path"],
            "status": status(row["file_bytes"]),
            **fields,
        }


def reject_reasons(folder):
    def get_reason(row):
        if row["status"] != "decision":
            return row["status"]
        if not row["decision"]:
            return "no_decision"
        if row["decision"].startswith("CONT-"):
            return "continuation"
        return "pending" if row["decision"] == "PENDING" else "other_decision"

    for year, rows in groups(file_status(folder), year_of).items():
        for reason, file_count in Counter(map(get_reason, rows)).items():
            yield {
                "data_year": year,
                "reason": reason,
                "files": file_count,
                "share": file_count / len(rows),
            }


def type_violations(folder):
    for row, doc in documents(folder):
        for name, value in doc.items():
            if name in RECORD_FIELDS and not is_well_typed(name, value):
                in_element = isinstance(value, list) and name in (
                    *LABEL_FIELDS,
                    "inventor_list",
                )
                violation = {
                    "field_name": name,
                    "json_type": JSON_TYPES[type(value)],
                    "in_element": in_element,
                }
                yield select_fields(row, "file_path") | violation


def infer_record_schema(folder):
    years_by_field_type = defaultdict(list)
    for row, doc in documents(folder):
        for name, value in doc.items():
            years_by_field_type[name, JSON_TYPES.get(type(value), "null")].append(
                year_of(row)
            )
    for (name, json_type), years in years_by_field_type.items():
        stats = {
            "document_count": len(years),
            "first_year": min(years),
            "last_year": max(years),
        }
        yield {
            "field_name": name,
            "json_type": json_type,
            "in_schema": name in RECORD_FIELDS,
            **stats,
        }


def drop_fields(folder):
    for row, doc in documents(folder):
        if doc.get("decision") in FINAL_DECISIONS:
            pruned_doc = {
                name: value for name, value in doc.items() if name not in BULKY_FIELDS
            }
            summary = {
                "fields_dropped": len(doc) - len(pruned_doc),
                "field_names": sorted(pruned_doc),
            }
            yield {
                "file_path": row["file_path"],
                **summary,
                "document_json": pruned_doc,
            }


def sample_valid_records(folder):
    for rows in groups(kept(table(folder, "raw_files")), year_of).values():
        for sample_no, row in enumerate(rows[:10], start=1):
            fields = select_fields(
                row, "data_year", "file_path", "application_number", "decision"
            )
            yield fields | {
                "sample_no": sample_no,
                "field_names": sorted(
                    parse_json_object(row["file_bytes"]).keys() - BULKY_FIELDS
                ),
            }


def field_size_report(folder):
    sizes_by_field = defaultdict(list)
    decided_bytes = Counter()
    for _, doc in documents(folder):
        for name, value in doc.items():
            if isinstance(value, str):
                sizes_by_field[name].append(len(value.encode()))
                decided_bytes[name] += (
                    sizes_by_field[name][-1]
                    if doc.get("decision") in FINAL_DECISIONS
                    else 0
                )
    for name, sizes in sizes_by_field.items():
        stats = {
            "value_count": len(sizes),
            "total_bytes": sum(sizes),
            "largest_bytes": max(sizes),
        }
        yield {
            "field_name": name,
            **stats,
            "decided_bytes": decided_bytes[name],
            "in_schema": name in RECORD_FIELDS,
        }


def skipped_duplicates(folder):
    for (year, number), (first_row, *duplicates) in groups(
        kept(table(folder, "raw_files")), year_and_number
    ).items():
        for row in duplicates:
            yield {
                "file_path": row["file_path"],
                "data_year": year,
                "application_number": number,
                "winner_path": first_row["file_path"],
                "same_bytes": row["file_bytes"] == first_row["file_bytes"],
                "same_decision": row["decision"] == first_row["decision"],
            }


def archive_health(folder):
    for archive in table(folder, "year_archives"):
        files, year = unpack_archive(archive), archive_year(archive)
        names = [name for name, _ in files or []]
        counts = {
            "files": len(names),
            "json_files": sum(name.endswith(".json") for name in names),
            "stray_files": sum(
                ".." in name.split("/") or not name.startswith(f"{year}/")
                for name in names
            ),
            "unpacked_bytes": sum(len(content) for _, content in files or []),
        }
        health = {"status": "ok" if files else "empty", **counts}
        if files is None:
            health = {"status": "damaged", **dict.fromkeys(counts)}
        yield {"archive_path": archive["archive_path"], "data_year": year, **health}


def extraction_audit(folder):
    content_by_path = {
        row["file_path"]: row["file_bytes"] for row in table(folder, "raw_files")
    }
    for row in extracted(table(folder, "year_archives")):
        state_by_content = {
            "absent": "missing",
            None: "unreadable",
            row["file_bytes"]: "same",
        }
        state = state_by_content.get(
            content_by_path.get(row["file_path"], "absent"), "differs"
        )
        yield select_fields(row, "file_path", "archive_path") | {"state": state}


def load_reconciliation(folder):
    source = groups(kept(table(folder, "raw_files")), year_and_number)
    target = groups(table(folder, "applications"), year_and_number)
    for key in source.keys() | target.keys():
        source_decisions, target_decisions = (
            {row["decision"] for row in side[key]} for side in (source, target)
        )
        state = "agrees" if source_decisions == target_decisions else "decision_differs"
        state = (
            "not_loaded"
            if not target_decisions
            else "no_source" if not source_decisions else state
        )
        counts = {"kept_files": len(source[key]), "stored_rows": len(target[key])}
        yield {
            "data_year": key[0],
            "application_number": key[1],
            **counts,
            "state": state,
        }


def decision_changes(folder):
    def get_decision(row):
        return (
            text_or_none((parse_json_object(row["file_bytes"]) or {}).get("decision"))
            or ""
        )

    files_by_path = {
        row["file_path"]: row for row in json_files(table(folder, "raw_files"))
    }
    pairs = (
        (files_by_path.get(new["file_path"]), new)
        for new in get_latest_versions(table(folder, "file_deliveries"))
    )
    changed = (
        (old, new)
        for old, new in pairs
        if old and new["modified_at"] >= old["modified_at"]
    )
    transitions = Counter(
        (get_decision(old), get_decision(new)) for old, new in changed
    )
    for (old, new), file_count in transitions.items():
        effect = [["outside", "enters"], ["leaves", "stays"]][old in FINAL_DECISIONS][
            new in FINAL_DECISIONS
        ]
        yield {
            "old_decision": old,
            "new_decision": new,
            "files": file_count,
            "effect": effect,
        }


def linked_duplicate_groups(folder):
    numbers_by_identifier = defaultdict(set)
    for row in table(folder, "applications"):
        if row["application_number"] not in (None, "", "000000000"):
            for name in ("application_number", "publication_number", "patent_number"):
                if row[name]:
                    numbers_by_identifier[name, row[name]].add(
                        row["application_number"]
                    )
    for number, group in components(numbers_by_identifier.values()).items():
        yield {
            "application_number": number,
            "group_id": min(group),
            "group_size": len(group),
        }


def inventor_groups(folder):
    def get_inventor_names(row):
        names = (
            (item["inventor_name_last"], item["inventor_name_first"])
            for item in row["inventor_list"] or []
            if item
        )
        return list(filter(all, names))

    columns = (
        "inventor_name_last",
        "inventor_name_first",
        "group_name_last",
        "group_name_first",
        "group_size",
    )
    for inventor, group in components(
        map(get_inventor_names, table(folder, "applications"))
    ).items():
        yield dict(zip(columns, (*inventor, *min(group), len(group))))


def stream_ingest(folder):
    return [stored(row, "file_path") for row in kept(table(folder, "raw_files"))]


def stream_archive_ingest(folder):
    for archive in table(folder, "year_archives"):
        yield from (
            stored(row, "archive_path", "file_path")
            for row in kept(extracted([archive]))
        )


def stream_upsert_latest(folder):
    return [
        stored(row, "file_path", "delivery_id")
        for row in kept(get_latest_versions(table(folder, "file_deliveries")))
    ]


def stream_daily_counters(folder):
    deliveries_by_id = {
        row["delivery_id"]: row for row in json_files(table(folder, "file_deliveries"))
    }
    for (day, year), rows in groups(
        deliveries_by_id.values(), lambda row: (row["modified_at"].date(), year_of(row))
    ).items():
        late_count = sum(
            row["received_at"] - row["modified_at"] > timedelta(hours=24)
            for row in rows
        )
        counts = {
            "scanned": len(rows),
            "kept": len(kept(rows)),
            "filtered": len(rows) - len(kept(rows)),
        }
        yield {"modified_day": day, "data_year": year, **counts, "late": late_count}


def stream_duplicate_ids(folder):
    for number, rows in groups(
        kept(table(folder, "file_deliveries")), lambda row: row["application_number"]
    ).items():
        paths, ids, decisions = (
            {row[name] for row in rows}
            for name in ("file_path", "delivery_id", "decision")
        )
        if number is not None and len(paths) > 1:
            counts = {
                "files": len(paths),
                "deliveries": len(ids),
                "conflicting": len(decisions) > 1,
            }
            yield {"application_number": number, **counts, "first_path": min(paths)}
