"""Generate a small dataset in which nearly every row is an edge case. All names, addresses and corruption are synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from rowtide.model import DAY_MS, MINUTE_MS
from rowtide.plans.dataset import SCHEMAS, epoch_ms
from tests.support.frames import add_parquet_file, stored_rows
from tests.support.plain_avro import EPOCH, encode_message

SEED = 11
FILES_PER_TABLE = 2
HOT_ID = 7
IDS = [
    -101,
    -100,
    -1,
    0,
    1,
    2,
    3,
    5,
    8,
    13,
    99,
    100,
    250,
    251,
    252,
    253,
    254,
    255,
    2**31 - 1,
    -(2**31),
]
WIDE_IDS = [*IDS, 2**31, 2**53 + 1, 2**53 + 2, -(2**62), *range(1000, 1030)]
NAMES = [
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    "Zoë",
    "Ａ",
    "😀",
    'say "hi"',
    "two\nlines\r",
    "x" * 200,
    "null",
]
EMAILS = ["", "none", "@", "a@b@C.example ", " A@X.example", "a@x.example"]
EMAILS += ["É@É.example", "b@y.example", "c@ z.example"]
TOPICS = [
    "shop.sales.customers",
    "outlet.sales.customers",
    "shop.sales.orders",
    "kiosk.crm.contacts",
]
JANUARY = epoch_ms("2024-01-01")
BUSY_MINUTES = epoch_ms("2024-01-28 23:54")

# Schema cases the sample data lacks: multi-type unions, an enum for a string field, case mismatches, recursion, no fields.
EDGE_CASE_SCHEMAS = {
    90: [
        {"name": "id", "type": ["string", "null", "long", "int"]},
        {"name": "email", "type": ["null", "string", "bytes"]},
        {
            "name": "__op",
            "type": [
                "null",
                {"type": "enum", "name": "Op", "symbols": ["c", "u"]},
                "string",
            ],
        },
        {"name": "__lsn", "type": ["int", "long", "null"]},
    ],
    91: [
        {"name": "id", "type": "long"},
        {"name": "Email", "type": "string", "default": "made-up@x.example"},
        {"name": "next", "type": ["null", "Odd"], "default": None},
    ],
    2**32 - 1: [],
}


class _EdgeCaseDataGenerator:
    def __init__(self, sample_dir):
        self.random = random.Random(SEED)
        self.pick = self.random.choice
        self.registry = list(stored_rows(sample_dir, "schema_versions"))
        for version_no, (schema_id, fields) in enumerate(
            EDGE_CASE_SCHEMAS.items(), start=1
        ):
            schema_json = json.dumps(
                {"type": "record", "name": "Odd", "fields": fields}
            )
            version = {
                "schema_id": schema_id,
                "subject": "odd-value",
                "version_no": version_no,
                "schema_json": schema_json,
            }
            self.registry.append(version)
        self.schemas = {
            row["schema_id"]: json.loads(row["schema_json"]) for row in self.registry
        }

    def chance(self, probability):
        return self.random.random() < probability

    def mostly(self, value):
        return None if self.chance(0.06) else value

    def id(self, choices=IDS):
        return HOT_ID if self.chance(1 / 3) else self.pick(choices)

    def op(self):
        return self.mostly(self.pick("uuuuuccdddrrDx"))

    def lsn(self):
        return self.mostly(self.pick([0, 2**55]) + self.random.randrange(-3, 40))

    def source_ms(self):
        day_offset = self.pick([-19724, 0, 14, 15, 19, 20, 21, 22, 27])
        half_hours = self.random.randrange(-2, 3)
        return self.mostly(
            JANUARY
            + day_offset * DAY_MS
            + half_hours * 30 * MINUTE_MS
            + self.pick([-1, 0, 1])
        )

    def transport_time(self):
        seconds = self.pick([0, 2, 10, 30, 60, 62, 70, 120, 358, 360])
        timestamp = EPOCH + timedelta(
            milliseconds=BUSY_MINUTES * self.chance(0.97), seconds=seconds
        )
        return timestamp + timedelta(microseconds=self.pick([-1, 0, 0, 1500]))

    def name(self):
        return self.mostly(self.pick(NAMES) if self.chance(0.4) else "Ann")

    def person(self, ids=IDS):
        names = {"first_name": self.name(), "last_name": self.name()}
        return {
            "id": self.mostly(self.id(ids)),
            **names,
            "email": self.mostly(self.pick(EMAILS)),
        }

    def change(self, ids=IDS):
        return {
            **self.person(ids),
            "__op": self.op(),
            "__source_ts_ms": self.source_ms(),
            "__lsn": self.lsn(),
        }

    def envelope(self, server, table, make_image):
        source_names = {"name": server, "schema": self.mostly("sales"), "table": table}
        source = {**source_names, "ts_ms": self.source_ms(), "lsn": self.lsn()}
        source["tx_id"] = self.mostly(self.random.randrange(150))
        capture_ts_ms = self.mostly(
            (source["ts_ms"] or 0) + self.pick([-5, 0, 7, 300, 2000, 2001])
        )
        images = {side: self.mostly(make_image()) for side in ("before", "after")}
        return {
            **images,
            "source": self.mostly(source),
            "op": self.op(),
            "ts_ms": capture_ts_ms,
        }

    def changelog(self):
        rows = [self.change(WIDE_IDS) for _ in range(400)]
        for step in range(12):
            # Build a chain of primary key changes that reuses earlier IDs and ends in a regular delete.
            key_change = {
                **self.change(),
                "__lsn": 100 + step,
                "email": f"{step // 3}@chain.example",
            }
            rows += [
                {**key_change, "id": 500 + step % 5, "__op": "d"},
                {**key_change, "id": 500 + (step + 1) % 5, "__op": "c"},
            ]
        rows.append({**self.change(), "id": 502, "__op": "d", "__lsn": 200})
        rows += [
            {
                **self.change(),
                "id": 600 + n // 2,
                "email": f"{(n + 1) // 2}@path.example",
            }
            for n in range(40)
        ]
        return rows + self.random.choices(rows, k=60) + [rows[0]] * 30

    def envelopes(self):
        for record_no in range(-3, 600, 2):
            table = self.pick(["customers", "customers", "leads", "unregistered"])
            envelope = self.envelope("shop", table, self.person)
            key = {"id": (envelope["after"] or self.person())["id"]}
            yield {
                "record_no": record_no,
                "record_key": self.mostly(key),
                "envelope": self.mostly(envelope),
            }

    def lines(self):
        def fuzz_value(value):
            return (
                self.pick([None, "17", 17, 1.0, 1e3, True, [1], {"id": 1}, 2**63])
                if self.chance(0.08)
                else value
            )

        payment_fields = {"status": "paid", "total_cents": -5}
        image_factories = {
            "customers": lambda: {**self.person(WIDE_IDS), "EMAIL": "other"},
            "orders": lambda: {
                "id": self.pick(WIDE_IDS),
                "customer_id": self.id(),
                **payment_fields,
            },
            "addresses": lambda: {
                "id": self.id(),
                "customer_id": self.id([4, 5]),
                "town": "Ely",
                "postal_code": 17,
            },
            "leads": lambda: {"id": self.id(), "email": self.pick(EMAILS), "a.b": 1},
        }
        noise_lines = [
            None,
            "",
            " ",
            "null",
            " null\t",
            "17",
            "[]",
            "{}",
            '"null"',
            "WARN flush",
            "nulls",
        ]
        for line_no in range(400):
            table = self.pick([*image_factories, "orders", "customers"])
            factory = image_factories[table]
            envelope = self.envelope(
                "depot",
                table,
                lambda factory=factory: {
                    k: fuzz_value(v) for k, v in factory().items()
                },
            )
            text = json.dumps(
                envelope, ensure_ascii=self.chance(0.5), sort_keys=self.chance(0.3)
            )
            if self.chance(0.12):
                text = self.pick(
                    [
                        *noise_lines,
                        text[:-1],
                        text + "x",
                        text + "]",
                        f"{text},{text}",
                        f"[{text}]",
                    ]
                )
            yield {"line_no": line_no, "line_text": text}

    def record(self, topic):
        change = self.change()
        if topic == "kiosk.crm.contacts":
            return self.envelope("kiosk", "contacts", self.person)
        if topic == "shop.sales.orders":
            order = {
                "status": self.pick(["open", "returned"]),
                "total": self.pick([b"\0", b"\xff", b"\x00\x80", b"\xfe\x01\x02"]),
                "placed_on": self.pick([-1, 19750]),
                "updated_at": self.pick([-1, 1706486100000001]),
                "gift": self.chance(0.5),
                "weight_kg": self.mostly(0.1),
                "tags": self.random.choices(NAMES, k=self.pick([0, 1, 5])),
                "extras": dict.fromkeys(
                    self.random.sample(NAMES, self.pick([0, 4])), self.pick(NAMES)
                ),
            }
            return {**change, **order}
        extra_fields = {"points": self.mostly(3), "phone": self.mostly("000")}
        extra_fields["next"] = self.mostly({"id": 1, "next": {"id": 2}})
        return {
            **change,
            **extra_fields,
            "id": str(change["id"]) if self.chance(0.2) else change["id"],
        }

    def encoded(self, topic, subject_suffix):
        subject_schema_ids = [
            row["schema_id"]
            for row in self.registry
            if row["subject"] == f"{topic}-{subject_suffix}"
        ]
        while True:
            try:
                schema_id = self.pick(
                    subject_schema_ids
                    if self.chance(0.8)
                    else [*self.schemas, 90, 90, 91]
                )
                data = encode_message(
                    self.record(topic) if subject_suffix == "value" else self.person(),
                    schema_id,
                    self.schemas,
                )
            except ValueError:
                continue
            corrupt_payloads = [
                None,
                b"",
                data[:4],
                data[:-1],
                b"\1" + data[1:],
                b"\0\0\0\3\xe7" + data[5:],
                data + b"\xff",
            ]
            return (
                self.pick([*corrupt_payloads, data.replace(b"Ann", b"A\xffn")])
                if self.chance(0.15)
                else data
            )

    def messages(self):
        rows = []
        for topic in TOPICS:
            values = [self.encoded(topic, "value") for _ in range(90)]
            for partition_no, offset, message_count in (
                (0, 2**32 - 70, 90),
                (1, -3, 40),
                (2**40, 63, 1),
            ):
                for _ in range(message_count):
                    value = values[0] if self.chance(0.1) else self.pick(values)
                    timestamp = self.mostly(self.transport_time())
                    key = self.encoded(topic, "key")
                    rows.append(
                        (
                            topic,
                            partition_no,
                            offset,
                            key,
                            value,
                            timestamp,
                            0 if timestamp else -1,
                        )
                    )
                    offset += self.pick([1] * 12 + [2, 130])
        return rows

    def deliveries(self, messages):
        relayed_messages = self.random.choices(
            messages[: len(messages) * 3 // 5], k=300
        )
        rows = [
            (message_id, row[0], row[4], self.transport_time())
            for message_id, row in enumerate(relayed_messages)
        ]
        return rows + self.random.choices(rows, k=40)

    def commits(self, messages):
        for commit_no in range(90):
            topic, partition_no, offset = self.pick(messages)[:3]
            consumer_group = self.pick(
                ["warehouse_loader", "search_indexer", "audit_reader"]
            )
            position = (
                partition_no + 9 * self.chance(0.05),
                offset + self.pick([0, 0, 1, 1, 20, -5000, 5000]),
            )
            yield (commit_no, consumer_group, topic, *position, self.transport_time())


def write(output_dir, sample_dir):
    generator = _EdgeCaseDataGenerator(sample_dir)
    messages = generator.messages()
    tables = {
        "schema_versions": generator.registry,
        "customer_changelog": generator.changelog(),
        "source_customers": [
            {**generator.person(), "id": key}
            for key in [HOT_ID, *WIDE_IDS[1::2], *range(2000, 2020)]
        ],
        "change_envelopes": generator.envelopes(),
        "envelope_lines": generator.lines(),
        "topic_messages": messages,
        "bus_messages": generator.deliveries(messages),
        "consumer_commits": generator.commits(messages),
    }
    for name, generated_rows in tables.items():
        rows = list(generated_rows)
        generator.random.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            add_parquet_file(
                f"{output_dir}/{name}.parquet",
                rows[file_index::FILES_PER_TABLE],
                SCHEMAS[name],
            )
