"""Row-by-row reference implementations for plans with no reference SQL. Each method is named after its plan."""

from __future__ import annotations

import json
import string
from collections import Counter, defaultdict
from datetime import timedelta

from tests.support.frames import stored_rows
from tests.support.plain_avro import (
    EPOCH,
    DecodedField,
    ReferenceAvroCodec,
    decode_message,
    encode_message,
)

SHOP = "shop.sales.customers"
OUTLET = "outlet.sales.customers"
NUMBER, TEXT = ("int", "long"), ("string",)
PERSON = {"id": NUMBER, "first_name": TEXT, "last_name": TEXT, "email": TEXT}
COLUMNS = {**PERSON, "__op": TEXT, "__source_ts_ms": NUMBER, "__lsn": NUMBER}
STRICT_COLUMNS = {
    **COLUMNS,
    "id": ("int",),
    "__source_ts_ms": ("long",),
    "__lsn": ("long",),
}
ERRORS = ("too_short", "bad_marker", "unknown_schema", "bad_body")
NULL = DecodedField("null", None)


def project_fields_by_name(fields, columns=COLUMNS):
    selected_fields = {name: (fields or {}).get(name, NULL) for name in columns}
    return tuple(
        field.value if field.kind in columns[name] else None
        for name, field in selected_fields.items()
    )


def find_mistyped_fields(fields, columns=COLUMNS):
    return sorted(
        name
        for name in columns
        if fields.get(name, NULL).kind not in ("null", *columns[name])
    )


def get_rejection_reason(fields):
    if unknown_fields := sorted(set(fields) - set(COLUMNS)):
        return "unknown_field", unknown_fields[0]
    return (
        ("wrong_type", find_mistyped_fields(fields)[0])
        if find_mistyped_fields(fields)
        else None
    )


def get_strict_load_error(value):
    if value.fields is None:
        return "undecodable" if value.error else "null_value"
    if set(COLUMNS) - set(value.fields):
        return "missing_field"
    if any(value.fields[name].kind == "null" for name in COLUMNS):
        return "null_field"
    return "wrong_type" if find_mistyped_fields(value.fields, STRICT_COLUMNS) else None


def millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def window(timestamp, duration_ms=2000):
    return None if timestamp is None else millis(timestamp) // duration_ms * duration_ms


def place(message):
    return message["partition_no"], message["msg_offset"]


def to_hex(data):
    return None if data is None else data.hex()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def latest_per_id(rows):
    def sort_key(row):
        _, first_name, last_name, email, op, source_ms, lsn = row
        return [
            (value is not None, value)
            for value in (lsn, source_ms, op, email, first_name, last_name)
        ]

    valid_rows = [row for row in rows if row[0] is not None and row[6] is not None]
    return {
        key: max(versions, key=sort_key)
        for key, versions in group_by_key(valid_rows, lambda row: row[0]).items()
    }


def components(nodes, linked_sets):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(component_by_node[node] for node in linked_nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


class BruteForce:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.registry = sorted(
            self.rows("schema_versions"), key=lambda row: row["version_no"]
        )
        self.schemas = {
            row["schema_id"]: json.loads(row["schema_json"]) for row in self.registry
        }

    def rows(self, table):
        return stored_rows(self.data_dir, table)

    def changelog(self):
        return [tuple(row.values()) for row in self.rows("customer_changelog")]

    def ids_of(self, subject):
        return [row["schema_id"] for row in self.registry if row["subject"] == subject]

    def messages(self, *topics):
        rows = [
            row
            for row in self.rows("topic_messages")
            if not topics or row["topic"] in topics
        ]
        return [
            (row, decode_message(row["msg_value"], self.schemas))
            for row in sorted(rows, key=place)
        ]

    def deliveries(self, *topics):
        rows = [
            row
            for row in self.rows("bus_messages")
            if not topics or row["topic"] in topics
        ]
        return [(row, decode_message(row["payload"], self.schemas)) for row in rows]

    @staticmethod
    def decodable(messages):
        return [(row, value) for row, value in messages if value.fields is not None]

    def _published(self, topic, key, row):
        """Return the encoded key and value as hex, or None if the record is rejected."""
        try:
            key_schema_id = self.ids_of(f"{topic}-key")[-1]
            value_schema_id = self.ids_of(f"{topic}-value")[-1]
            key_bytes = key and encode_message(key, key_schema_id, self.schemas)
            return (
                to_hex(key_bytes),
                encode_message(row, value_schema_id, self.schemas).hex(),
            )
        except (IndexError, ValueError):
            return None

    def capture_changes_to_topics(self):
        for record in self.rows("change_envelopes"):
            envelope = record["envelope"] or {}
            image = envelope.get("before" if envelope.get("op") == "d" else "after")
            source = envelope.get("source")
            if (
                image
                and source
                and None
                not in (
                    topic_parts := [source["name"], source["schema"], source["table"]]
                )
            ):
                row = {
                    **image,
                    "__op": envelope["op"],
                    "__source_ts_ms": source["ts_ms"],
                    "__lsn": source["lsn"],
                }
                if message := self._published(
                    ".".join(topic_parts), record["record_key"], row
                ):
                    yield record["record_no"], ".".join(topic_parts), *message

    def capture_snapshot_to_topic(self):
        for row in self.rows("source_customers"):
            change = {**row, "__op": "r", "__source_ts_ms": 1706487600000, "__lsn": 0}
            if message := self._published(SHOP, {"id": row["id"]}, change):
                yield row["id"], SHOP, *message

    def direct_ingest_table(self):
        return [
            project_fields_by_name(value.fields)
            for _, value in self.decodable(self.messages(SHOP))
        ]

    def direct_ingest_text(self):
        return [
            (window(row["msg_ts"]), *project_fields_by_name(value.fields))
            for row, value in self.messages(SHOP)
        ]

    def topic_decode_strict(self):
        return [
            (*place(row), *project_fields_by_name(value.fields))
            for row, value in self.decodable(self.messages(SHOP))
        ]

    def typed_row_project(self):
        for row, value in self.messages(SHOP, OUTLET):
            yield row["topic"], *place(row), *project_fields_by_name(
                value.fields, STRICT_COLUMNS
            ), get_strict_load_error(value)

    def relayed_ingest_table(self):
        return [
            project_fields_by_name(v.fields)
            for _, v in self.decodable(self.deliveries(SHOP))
            if not get_rejection_reason(v.fields)
        ]

    def relay_then_ingest(self):
        return [
            project_fields_by_name(v.fields)
            for _, v in self.decodable(self.messages(OUTLET))
            if not get_rejection_reason(v.fields)
        ]

    def failed_rows_sink(self):
        for row, value in self.decodable(self.deliveries()):
            if reason := get_rejection_reason(value.fields):
                yield row["message_id"], row["topic"], value.schema_id, *reason, row[
                    "payload"
                ].hex()

    def topic_decode_lenient(self):
        return [
            (row["message_id"], row["topic"], *project_fields_by_name(v.fields))
            for row, v in self.decodable(self.deliveries())
        ]

    def topic_decode_report(self):
        for row, value in self.deliveries():
            if row["payload"] is not None:
                failed_payload_hex = value.error and row["payload"].hex()
                yield row["message_id"], row[
                    "topic"
                ], value.error, failed_payload_hex, *project_fields_by_name(
                    value.fields
                )

    def topic_decode_key_value(self):
        for row, value in self.messages(OUTLET):
            key_and_value = (decode_message(row["msg_key"], self.schemas), value)
            statuses = [
                "error" if part.error else "null" if part.fields is None else "ok"
                for part in key_and_value
            ]
            ids = [
                project_fields_by_name(part.fields, {"id": NUMBER + TEXT})[0]
                for part in key_and_value
            ]
            id_strings = [
                None if record_id is None else str(record_id) for record_id in ids
            ]
            ids_match = None if None in id_strings else id_strings[0] == id_strings[1]
            yield *place(row), *statuses, *id_strings, *project_fields_by_name(
                value.fields, {"__op": TEXT, "__lsn": NUMBER}
            ), ids_match

    def _outcome_counts(self, messages):
        for topic, group in group_by_key(
            messages, lambda pair: pair[0]["topic"]
        ).items():
            counts = Counter(
                value.error or (value.fields is not None) for _, value in group
            )
            yield topic, len(group), *(
                counts[outcome] for outcome in (False, True, *ERRORS)
            )

    def stream_decode_counts(self):
        return self._outcome_counts(self.messages())

    def stream_observe(self):
        return self._outcome_counts(self.deliveries())

    def strict_ingest_blockers(self):
        partitions = group_by_key(
            self.messages(SHOP, OUTLET),
            lambda pair: (pair[0]["topic"], pair[0]["partition_no"]),
        )
        for partition, group in partitions.items():
            failures = [
                (row["msg_offset"], get_strict_load_error(v), i)
                for i, (row, v) in enumerate(group)
                if get_strict_load_error(v)
            ]
            yield *partition, len(group), len(failures), *(
                failures[0] if failures else (None, None, len(group))
            )

    def _subject_records(self, topic):
        for row, value in self.decodable(self.messages(topic)):
            if value.schema_id in self.ids_of(f"{topic}-value"):
                yield row, value.fields, {
                    name: field.value for name, field in value.fields.items()
                }

    def envelope_avro_read(self):
        for row, _, record in self._subject_records("kiosk.crm.contacts"):
            source_values = [
                record["source"][name] for name in ("ts_ms", "lsn", "tx_id")
            ]
            image_values = [
                (record[side] or {}).get(name)
                for side in ("before", "after")
                for name in PERSON
            ]
            yield *place(row), record["op"], *source_values, record[
                "ts_ms"
            ], *image_values

    def decode_typed_orders(self):
        passthrough_columns = (
            "id",
            "customer_id",
            "status",
            "total",
            "placed_on",
            "updated_at",
            "gift",
            "weight_kg",
            "tags",
        )
        for row, fields, record in self._subject_records("shop.sales.orders"):
            keys = (
                sorted(record["extras"], key=str.encode) if "extras" in record else None
            )
            values = keys and [record["extras"][key] for key in keys]
            yield *place(row), *(
                record[name] for name in passthrough_columns
            ), keys, values, *project_fields_by_name(fields)[4:]

    def ingest_evolving_table(self):
        columns = {**COLUMNS, "points": NUMBER, "verified": ("boolean",)}
        return [
            project_fields_by_name(f, columns)
            for _, f, _ in self._subject_records(OUTLET)
            if not find_mistyped_fields(f, columns)
        ]

    def schema_drift_report(self):
        decoded = self.decodable(self.messages(SHOP, OUTLET))
        for (topic, schema_id), group in group_by_key(
            decoded, lambda pair: (pair[0]["topic"], pair[1].schema_id)
        ).items():
            codec = ReferenceAvroCodec(self.schemas[schema_id])
            field_types = {
                field["name"]: field["type"] for field in codec.schema["fields"]
            }
            yield from (
                (topic, schema_id, name, "missing", len(group), 0)
                for name in COLUMNS
                if name not in field_types
            )
            for name, avro_type in field_types.items():
                branch_types = {
                    codec.resolve(branch)["type"]
                    for branch in (
                        avro_type if isinstance(avro_type, list) else [avro_type]
                    )
                }
                if name not in COLUMNS or branch_types - {"null", *COLUMNS[name]}:
                    non_null_count = sum(
                        value.fields[name].kind != "null" for _, value in group
                    )
                    yield topic, schema_id, name, (
                        "retyped" if name in COLUMNS else "extra"
                    ), len(group), non_null_count

    def topic_reencode(self):
        target_schema_id = self.ids_of(f"{OUTLET}-value")[3]
        for row, value in self.messages(OUTLET):
            if value.fields is None:
                yield *place(row), "undecodable" if value.error else "tombstone", None
                continue
            try:
                payload = encode_message(
                    {name: field.value for name, field in value.fields.items()},
                    target_schema_id,
                    self.schemas,
                )
            except ValueError:
                payload = None
            is_compatible = payload and not find_mistyped_fields(
                value.fields, {**COLUMNS, "points": ("int",)}
            )
            yield *place(row), *(
                ("converted", payload.hex())
                if is_compatible
                else ("incompatible", None)
            )

    def out_of_order_messages(self):
        lsns_by_key = defaultdict(list)
        for row, value in self.messages(SHOP, OUTLET):
            key, lsn = project_fields_by_name(
                value.fields, {"id": NUMBER, "__lsn": NUMBER}
            )
            if key is not None and lsn is not None:
                previous_lsns = lsns_by_key[row["topic"], row["partition_no"], key]
                if previous_lsns and lsn < max(previous_lsns):
                    yield row["topic"], *place(row), key, lsn, max(
                        previous_lsns
                    ), lsn in previous_lsns
                previous_lsns.append(lsn)

    def merge_topic_into_replica(self):
        merged = {
            key: (*row, "kept") for key, row in latest_per_id(self.changelog()).items()
        }
        for key, row in latest_per_id(self.direct_ingest_table()).items():
            if key not in merged or row[6] > merged[key][6]:
                merged[key] = (
                    *row,
                    (
                        "updated"
                        if key in merged and merged[key][4] != "d"
                        else "inserted"
                    ),
                )
        return [row for row in merged.values() if row[4] != "d"]

    def backfill_missing_changes(self):
        ingested_keys = {(row[0], row[6]) for row in self.changelog()}
        for row in self.direct_ingest_table():
            if (
                None not in (change_key := (row[0], row[6]))
                and change_key not in ingested_keys
            ):
                ingested_keys.add(change_key)
                yield row

    def stream_dedupe_redeliveries(self):
        rows = {
            project_fields_by_name(value.fields)
            for _, value in self.messages(SHOP) + self.deliveries(SHOP)
        }
        return [row for row in rows if row[0] is not None and row[6] is not None]

    def stream_window_op_counts(self):
        for key, group in group_by_key(
            self.deliveries(),
            lambda pair: (pair[0]["topic"], window(pair[0]["publish_ts"])),
        ).items():
            ops = [
                project_fields_by_name(value.fields)[4]
                for _, value in self.decodable(group)
            ]
            counts = [ops.count(op) for op in "cud"]
            yield *key, len(group), *counts, len(ops) - sum(counts), len(group) - len(
                ops
            )

    def shared_email_identities(self):
        rows = [row for row in self.changelog() if row[0] is not None]
        lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        rows_by_email = group_by_key(
            rows, lambda row: (row[3] or "").strip(" ").translate(lowercase_table)
        )
        id_sets = [
            {row[0] for row in group}
            for email, group in rows_by_email.items()
            if "@" in email
        ]
        component_by_id = components(
            {row[0] for row in rows}, [ids for ids in id_sets if len(ids) <= 20]
        )
        return [(key, min(ids), len(ids)) for key, ids in component_by_id.items()]

    def transaction_replay_groups(self):
        tx_ids_by_row = defaultdict(set)
        for record in self.rows("change_envelopes"):
            envelope = record["envelope"] or {}
            image = envelope.get("before" if envelope.get("op") == "d" else "after")
            source = envelope.get("source")
            if (
                image
                and source
                and source["name"] == "shop"
                and envelope["op"] in list("rcud")
            ):
                row_key = (source["schema"], source["table"], image["id"])
                if None not in (*row_key, source["lsn"], source["tx_id"]):
                    tx_ids_by_row[row_key].add(source["tx_id"])
        component_by_tx = components(
            set().union(*tx_ids_by_row.values()), tx_ids_by_row.values()
        )
        row_counts = Counter(
            min(component_by_tx[min(tx_ids)]) for tx_ids in tx_ids_by_row.values()
        )
        return [
            (tx_id, min(group), len(group), row_counts[min(group)])
            for tx_id, group in component_by_tx.items()
        ]
