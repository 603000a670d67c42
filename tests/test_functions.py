"""Edge-case tests for column expressions, using synthetic valid and malformed JSON lines."""

from __future__ import annotations

import json

from pyspark.sql.functions import struct, timestamp_micros
from pyspark.sql.types import ArrayType, DoubleType

from rowtide.functions.columns import to_json_with_nulls, window_start_ms
from rowtide.functions.frames import MAX_FETCHED_VALUES, build_range_predicate
from rowtide.jobs.maintenance import write_replicas
from rowtide.model import BIGINT, BOOLEAN, LINE_SCHEMA, STRING, struct_of
from rowtide.sources.json_envelopes import image_columns, parse_lines
from tests.support.frames import bag, make_df

SOURCE_JSON_FRAGMENT = (
    '"source": {"name": "db", "schema": "app", "table": "items", "lsn": 1}'
)


def line(fields='"id": 1', source=SOURCE_JSON_FRAGMENT):
    return f'{{"op": "c", "after": {{{fields}}}, {source}}}'


def lines_of(spark, *texts):
    return make_df(spark, enumerate(texts), LINE_SCHEMA)


def test_windows_are_half_open_and_preserve_null_timestamps(spark):
    cases = [(-1, -2000), (0, 0), (1_999_999, 0), (2_000_000, 2000), (None, None)]
    timestamps_df = make_df(
        spark, [case[:1] for case in cases], struct_of(micros=BIGINT)
    )
    assert bag(
        timestamps_df.select(
            "micros", window_start_ms(timestamp_micros("micros"), 2000)
        )
    ) == bag(cases)


def test_json_is_single_line_unless_pretty_printed(spark):
    row = {"id": None, "name": 'two\n"lines"'}
    df = make_df(spark, [row], struct_of(id=BIGINT, name=STRING))
    compact, pretty = df.select(
        to_json_with_nulls(struct("*")), to_json_with_nulls(struct("*"), pretty=True)
    ).first()
    assert json.loads(compact) == json.loads(pretty) == row
    assert (compact.count("\n"), pretty.count("\n")) == (0, 3)


def test_change_line_must_be_single_strict_json_object(spark):
    lines_by_status = {
        "change": [line(), f" {line()}\t", line('"\\u0069d": -9223372036854775808')],
        "tombstone": ["null", " null\r\n"],
        "bad": [
            *(None, "", "NULL", "null null", "[null]"),
            *(line() + suffix for suffix in ("x", "]", ",1]", line())),
            *(
                line(f'"id": {number}')
                for number in ("1.0", "1e0", '"1"', "01", "9223372036854775808")
            ),
            *(
                line(f'"id": 1, {extra_field}')
                for extra_field in ("", '"x": NaN', "'x': 1", "x: 1", '"x": "a\tb"')
            ),
            line('"ID": 1'),
            line()[:-1],
        ],
    }
    expected = [
        (text, status) for status, texts in lines_by_status.items() for text in texts
    ]
    assert bag(
        parse_lines(lines_of(spark, *dict(expected))).select("line_text", "status")
    ) == bag(expected)


def test_field_with_mismatched_json_type_is_null(spark):
    schema = struct_of(
        code=STRING, name=STRING, gift=BOOLEAN, kg=DoubleType(), tags=ArrayType(STRING)
    )
    lines_df = lines_of(
        spark,
        line(
            '"id": 1, "code": "07", "name": "n", "gift": true, "kg": 2, "tags": ["a", 1], "spot": {"x": 1}'
        ),
        line(
            '"id": 2, "code": 7, "name": 7, "gift": "true", "kg": "2", "tags": "a", "spot": [1]'
        ),
        line('"id": 3, "code": 7.5, "kg": 0.1, "tags": [], "spot": {"x": "1"}'),
    )
    typed_df = parse_lines(lines_df).select(
        image_columns(struct_of(schema, spot=struct_of(x=BIGINT)), ["code"])
    )
    expected = [
        ("07", "n", True, 2.0, ["a", None], (1,)),
        ("7", *[None] * 5),
        (None, None, None, 0.1, [], (None,)),
    ]
    assert bag(typed_df) == bag(expected)


def test_table_discovery_handles_special_characters_and_name_collisions(
    spark, tmp_path
):
    source = SOURCE_JSON_FRAGMENT.replace("items", "../it ems")
    lines_df = lines_of(
        spark,
        line('"id": 1, "ID": "x", "__lsn": true, "a.b": 1, "": null', source),
        line('"id": 2, "a.b": "one"', source),
    )
    (replica,) = write_replicas(lines_df, str(tmp_path)).values()
    assert [path.name for path in tmp_path.iterdir()] == ["table-db.app...%2Fit%20ems"]
    data_dtypes = {
        "id": "bigint",
        "ID_": "string",
        "__lsn_": "boolean",
        "a.b": "variant",
        "_": "variant",
    }
    assert dict(replica.read().dtypes) == {
        **data_dtypes,
        "__lsn": "bigint",
        "__source_ts_ms": "bigint",
    }
    assert bag(replica.read().selectExpr("id", "to_json(`a.b`)")) == bag(
        [(1, "1"), (2, '"one"')]
    )


def test_range_predicate_covers_large_batch_and_skips_wide_gaps(spark):
    size = 2 * MAX_FETCHED_VALUES
    edge_cases_df = make_df(
        spark, [(None,), (-(2**63),), (2**63 - 1,)], struct_of(id=BIGINT)
    )
    batch_df = (
        spark.range(size).union(spark.range(3 * size, 4 * size)).union(edge_cases_df)
    )
    stored_df = spark.range(-size, 6 * size).union(edge_cases_df)
    assert bag(stored_df.where(build_range_predicate(batch_df, "id"))) == bag(batch_df)
    assert bag(stored_df.where(build_range_predicate(batch_df.limit(0), "id"))) == bag(
        [(None,)]
    )
