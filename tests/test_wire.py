"""Tests for the Avro wire format. All records and corrupt payloads are synthetic."""

from __future__ import annotations

import io
import json
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.functions import wire
from rowtide.functions.avro_read import PADDING, SKIP, AvroBatchReader
from rowtide.functions.avro_schema import parse_schema, to_spark_type
from rowtide.functions.avro_walk import AvroCursor
from rowtide.functions.avro_write import write
from rowtide.model import BIGINT, BINARY, struct_of
from rowtide.operators import codec
from rowtide.plans.dataset import CHANGELOG_COLUMNS, CUSTOMERS
from tests.support.frames import bag, make_df
from tests.support.plain_avro import ReferenceAvroCodec, header, encode_long

# Two sample rows and their bodies, as encoded by the Apache Avro library with schema 2.
ADA = (1001, "Ada", "Ng", "a@x.io", "c", 1704067200000, 8)
ADA_BODY = bytes.fromhex("d20f06416461044e670c6140782e696f0280d08fa598630202630210")
ZOE = (-1, "Zoë", "", "z@x.io", "r", 1704067201999, None)
ZOE_BODY = bytes.fromhex("01085a6fc3ab000c7a40782e696f029eef8fa5986302027200")

POINT_SCHEMA = {
    "type": "record",
    "name": "Point",
    "fields": [{"name": "x", "type": "int"}, {"name": "tag", "type": "string"}],
}
FIELD_TYPES = {
    "flag": "boolean",
    "small": "int",
    "large": ["long", "null"],
    "single": "float",
    "real": ["null", "double"],
    "blob": "bytes",
    "text": ["null", "string"],
    "pair": {"type": "fixed", "name": "Pair", "size": 2},
    "suit": {"type": "enum", "name": "Suit", "symbols": ["clubs", "hearts"]},
    "origin": ["null", POINT_SCHEMA],
    "route": {"type": "array", "items": ["null", "test.Point"]},
    "index": ["null", {"type": "map", "values": {"type": "array", "items": "long"}}],
}
ALL_TYPES_SCHEMA = {
    "type": "record",
    "name": "Everything",
    "namespace": "test",
    "fields": [
        {"name": name, "type": avro_type} for name, avro_type in FIELD_TYPES.items()
    ],
}

INTS = st.integers(-(2**31), 2**31 - 1)
LONGS = st.integers(-(2**63), 2**63 - 1)
POINTS = st.none() | st.fixed_dictionaries({"x": INTS, "tag": st.text()})
RECORDS = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "small": INTS,
        "large": st.none() | LONGS,
        "single": st.floats(width=32, allow_nan=False),
        "real": st.none() | st.floats(allow_nan=False),
        "blob": st.binary(max_size=200),
        "text": st.none() | st.text(),
        "pair": st.binary(min_size=2, max_size=2),
        "suit": st.sampled_from(["clubs", "hearts"]),
        "origin": POINTS,
        "route": st.lists(POINTS, max_size=4),
        "index": st.none()
        | st.dictionaries(st.text(max_size=3), st.lists(LONGS, max_size=3), max_size=3),
    }
)
quick = settings(max_examples=60, deadline=None, database=None)


def avro_to_arrow_type(schema):
    return to_arrow_type(to_spark_type(parse_schema(json.dumps(schema))))


def decode_bodies(schema, bodies, target_type=None):
    """Return the decoded value of each Avro body, or "broken" if the body is malformed."""
    end_offsets = np.cumsum([len(body) for body in bodies])
    data = np.frombuffer(b"".join(bodies) + bytes(PADDING), np.uint8)
    reader = AvroBatchReader(data, np.concatenate([[0], end_offsets[:-1]]), end_offsets)
    target_type = avro_to_arrow_type(schema) if target_type is None else target_type
    values = reader.read(
        parse_schema(json.dumps(schema)), np.arange(len(bodies)), target_type
    )
    values.validate(full=True)
    decoded = values.to_pylist(maps_as_pydicts="strict")
    return [
        "broken" if is_malformed else value
        for value, is_malformed in zip(decoded, reader.broken, strict=True)
    ]


def encode_values(schema, values, arrow_type=None):
    return write(
        parse_schema(json.dumps(schema)),
        pa.array(values, arrow_type or avro_to_arrow_type(schema)),
    ).to_pylist()


@quick
@given(st.lists(RECORDS, min_size=1, max_size=5))
def test_all_types_encode_and_decode_per_avro_spec(records):
    bodies = [ReferenceAvroCodec(ALL_TYPES_SCHEMA).write(record) for record in records]
    assert decode_bodies(ALL_TYPES_SCHEMA, bodies) == records
    assert decode_bodies(ALL_TYPES_SCHEMA, bodies * 20) == records * 20
    assert encode_values(ALL_TYPES_SCHEMA, records) == bodies


@quick
@given(RECORDS, st.integers())
def test_corruption_detection_matches_reference_codec(record, seed):
    reference_codec = ReferenceAvroCodec(ALL_TYPES_SCHEMA)
    rng = random.Random(seed)
    valid_body = reference_codec.write(record)
    offsets = [rng.randrange(len(valid_body)) for _ in range(40)]
    bodies = [valid_body[:offset] for offset in offsets] + [
        valid_body[:offset] + rng.randbytes(1) + valid_body[offset + 1 :]
        for offset in offsets
    ]

    def is_rejected_by_reference(body):
        try:
            reference_codec.read_fields(io.BytesIO(body))
        except ValueError:
            return True
        return False

    def is_rejected_by_cursor(body):
        try:
            AvroCursor(memoryview(body), 0, len(body)).value(
                parse_schema(json.dumps(ALL_TYPES_SCHEMA))
            )
        except ValueError:
            return True
        return False

    assert list(map(is_rejected_by_cursor, bodies)) == list(
        map(is_rejected_by_reference, bodies)
    )
    for target_type in (None, SKIP):
        assert [
            value == "broken"
            for value in decode_bodies(ALL_TYPES_SCHEMA, bodies, target_type)
        ] == list(map(is_rejected_by_reference, bodies))


@quick
@given(record=RECORDS)
def test_encoded_bytes_round_trip_through_apache_avro(spark, record):
    # Apache Avro stores maps in hash order, so keep at most one entry to make the bytes predictable.
    record["index"] = record["index"] and dict(list(record["index"].items())[:1])
    (encoded,) = encode_values(ALL_TYPES_SCHEMA, [record])
    jvm_avro = spark._jvm.org.apache.avro
    schema = jvm_avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    decoder = jvm_avro.io.DecoderFactory.get().binaryDecoder(encoded, None)
    datum = jvm_avro.generic.GenericDatumReader(schema).read(None, decoder)
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = jvm_avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
    jvm_avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    assert bytes(output_stream.toByteArray()) == encoded


@pytest.mark.parametrize(
    ("schema", "body"),
    [
        ("int", encode_long(2**31)),
        ("long", b"\xff" * 9 + b"\x02"),
        ("long", b"\x80" * 12),
        ("boolean", b"\x02"),
        ("string", encode_long(-1)),
        ("string", encode_long(2**62) + b"abc"),
        ("string", b"\x04\xc0\x80"),
        ("string", b"\x06\xed\xa0\x80"),
        (["null", "int"], b"\x04\x00"),
        (FIELD_TYPES["suit"], b"\x04"),
        ({"type": "array", "items": "int"}, encode_long(2**30) + b"\x02\x00"),
        ({"type": "array", "items": "null"}, encode_long(-(2**63)) + b"\x00\x00"),
    ],
)
def test_out_of_range_values_mark_body_as_malformed(schema, body):
    assert decode_bodies(schema, [body]) == ["broken"]


def test_decodes_multi_block_arrays_and_duplicate_map_keys():
    sized_then_unsized_blocks = (
        encode_long(-2) + encode_long(2) + b"\x02\x04" + b"\x02\x06" + b"\x00"
    )
    assert decode_bodies(
        {"type": "array", "items": "int"}, [sized_then_unsized_blocks, b"\x00"]
    ) == [[1, 2, 3], []]
    assert decode_bodies(
        {"type": "map", "values": "int"}, [b"\x06\x02a\x02\x02b\x04\x02a\x06\x00"]
    ) == [{"a": 3, "b": 2}]


def test_nesting_depth_is_limited_only_by_body_size():
    linked_list_schema = {
        "type": "record",
        "name": "Link",
        "fields": [{"name": "next", "type": ["null", "Link"]}],
    }
    assert decode_bodies(
        linked_list_schema, [b"\x02" * 5000 + b"\x00", b"\x02" * 5000], SKIP
    ) == [None, "broken"]
    tree_schema = {
        "type": "record",
        "name": "Tree",
        "fields": [{"name": "below", "type": {"type": "array", "items": "Tree"}}],
    }
    assert (
        decode_bodies(tree_schema, [b"\x02" * 1000 + b"\x00" * 1001] * 40, SKIP)
        == [None] * 40
    )
    non_terminating_schema = {
        "type": "record",
        "name": "Loop",
        "fields": [{"name": "again", "type": "Loop"}],
    }
    assert decode_bodies(non_terminating_schema, [b"\x00"], SKIP) == ["broken"]


def test_large_array_is_decoded_without_per_element_batch_reads(monkeypatch):
    schema = {"type": "array", "items": "string"}
    tags = [["a"] * 50_000, *[["b", "é"]] * 99]
    read_calls = []
    original_read = AvroBatchReader.read
    monkeypatch.setattr(
        AvroBatchReader,
        "read",
        lambda *args: read_calls.append(1) or original_read(*args),
    )
    assert decode_bodies(schema, encode_values(schema, tags)) == tags
    assert len(read_calls) < 10


def test_fixed_decimal_overflow_depends_on_value_not_byte_width():
    schema = {
        "type": "fixed",
        "name": "Wide",
        "size": 20,
        "logicalType": "decimal",
        "precision": 38,
        "scale": 2,
    }
    bodies = [
        unscaled.to_bytes(20, "big", signed=True)
        for unscaled in (150, -150, 2**130, -(2**127) - 1)
    ]
    assert decode_bodies(schema, bodies) == [
        Decimal("1.50"),
        Decimal("-1.50"),
        None,
        None,
    ]
    assert encode_values(schema, [Decimal("1.50"), Decimal("-1.50")]) == bodies[:2]
    assert decode_bodies(
        {**schema, "size": 40}, [bytes(39) + b"\x01", b"\x01" + bytes(39)]
    ) == [Decimal("0.01"), None]


def test_decimals_convert_losslessly_or_return_null():
    schema = {"type": "bytes", "logicalType": "decimal", "precision": 38, "scale": 2}
    values = [
        Decimal(text)
        for text in ("0", "-0.01", "1.27", "1.28", "-1.28", "-1.29", "9" * 36 + ".99")
    ]
    bodies = encode_values(schema, values)
    assert [body.hex() for body in bodies[:6]] == [
        "0200",
        "02ff",
        "027f",
        "040080",
        "0280",
        "04ff7f",
    ]
    assert decode_bodies(schema, bodies) == values
    assert decode_bodies(schema, bodies, pa.decimal128(12, 2)) == [*values[:6], None]
    assert decode_bodies(schema, bodies[:2], pa.decimal128(5, 1)) == [0, None]
    low_precision_schema = {**schema, "precision": 2, "scale": 1}
    assert encode_values(
        low_precision_schema, [Decimal("0.25"), Decimal("10")], pa.decimal128(5, 2)
    ) == [None, None]


def test_timestamp_millis_preserves_time_unit():
    schema = {"type": "long", "logicalType": "timestamp-millis"}
    timestamp, out_of_range = decode_bodies(
        schema, [encode_long(-1500), encode_long(2**62)]
    )
    assert (timestamp.timestamp(), out_of_range) == (-1.5, None)
    assert encode_values(schema, [timestamp]) == [encode_long(-1500)]


def test_decodes_known_payloads_and_reports_errors_by_precedence(spark, registry):
    null_record = (None,) * 7
    cases = [
        (header(2) + ADA_BODY, None, ADA),
        (header(2) + ZOE_BODY + b"further bytes", None, ZOE),
        (None, None, null_record),
        (b"", "too_short", null_record),
        (b"\x01\0\0\0", "too_short", null_record),
        (b"\x01" + header(999)[1:], "bad_marker", null_record),
        (header(2**31) + ADA_BODY, "unknown_schema", null_record),
        (header(2) + ADA_BODY[:-1], "bad_body", null_record),
    ]
    payloads = make_df(
        spark, [case[:1] for case in cases], struct_of(msg_value=BINARY)
    ).coalesce(1)
    decoded = codec.decode(payloads, registry, CHANGELOG_COLUMNS)
    assert bag(decoded.select("msg_value", "decoded.error", "decoded.record.*")) == bag(
        (*case[:2], *case[2]) for case in cases
    )
    assert decoded.where(
        ~wire.schema_id(col("msg_value")).eqNullSafe(col("decoded.schema_id"))
    ).isEmpty()


def test_encodes_known_rows_and_reports_invalid_fields(spark, registry):
    df = make_df(
        spark,
        [ADA, ZOE, (2**31, *ADA[1:]), (5, None, *ADA[2:])],
        CUSTOMERS.changelog_schema,
    )
    encoded = codec.encode(df, registry, struct("*"), lit(2), "encoded").select(
        "encoded.*"
    )
    expected = [
        (header(2) + ADA_BODY, None),
        (header(2) + ZOE_BODY, None),
        (None, "id"),
        (None, "first_name"),
    ]
    assert bag(encoded) == bag(expected)


def test_missing_fields_use_schema_defaults_of_any_type(spark):
    defaults = {
        "flag": True,
        "single": 1,
        "blob": "ÿ",
        "suit": "hearts",
        "origin": None,
    }
    defaults["route"] = [{"x": 1, "tag": ""}]
    fields = [
        {"name": name, "type": FIELD_TYPES[name], "default": value}
        for name, value in defaults.items()
    ]
    base_schema = {
        "type": "record",
        "name": "Row",
        "namespace": "test",
        "fields": [{"name": "id", "type": "long"}],
    }
    evolved_schema = {**base_schema, "fields": base_schema["fields"] + fields}
    schemas = {1: json.dumps(base_schema), 2: json.dumps(evolved_schema)}
    df = make_df(spark, [(5,)], struct_of(id=BIGINT))
    for schema_id in schemas:
        payload = wire.encode(struct("id"), lit(schema_id), schemas)["payload"]
        record = wire.decode(payload, schemas, wire.ReaderSchema.from_avro(schemas[2]))[
            "record"
        ]
        decoded = df.select(record.alias("row")).select("row.*")
        assert bag(decoded) == bag([(5, True, 1.0, b"\xff", "hearts", None, [(1, "")])])
