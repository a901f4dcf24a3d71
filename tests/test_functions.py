"""Unit tests for column expressions using hand-picked inputs."""

import contextlib
import datetime as dt
import math
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support.frames import frame
from tiercast.functions import arrays, csv_lines, dates, node_ids, numbers, stretches


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = frame(spark, f"value {data_type}", [(value,) for value, _ in cases])
        actual = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_parse_sales_date(check):
    valid = [("2.1.2023", dt.date(2023, 1, 2)), ("29.02.2024", dt.date(2024, 2, 29))]
    invalid = [
        "29.02.2023",
        "0.1.2023",
        "1.13.2023",
        "1.1.23",
        "001.1.2023",
        "1.1.0000",
        "1.1.2023\n",
    ]
    invalid += [
        " 1.1.2023",
        "1.1.2023 00:00",
        "+1.1.2023",
        "１.1.2023",
        "2023-01-01",
        "",
        None,
    ]
    check(
        dates.parse_sales_date, "string", [*valid, *[(text, None) for text in invalid]]
    )


def test_date_parsing_matches_reference_on_two_character_mutations(check):
    def parse_reference(text):
        match = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", text)
        with contextlib.suppress(ValueError):
            return match and dt.date(*map(int, reversed(match.groups())))
        return None

    mutated_dates = set()
    for positions in combinations(range(10), 2):
        for characters in product("013.-+ T\né", repeat=2):
            replacements = dict(zip(positions, characters))
            mutated_dates.add(
                "".join(
                    replacements.get(i, char) for i, char in enumerate("30.11.2020")
                )
            )
    check(
        dates.parse_sales_date,
        "string",
        [(text, parse_reference(text)) for text in mutated_dates],
    )


def test_strict_parsing_raises_on_invalid_date(check):
    with pytest.raises(Exception, match="bad sales date: 31.02.2023"):
        check(
            lambda text: dates.parse_sales_date(text, strict=True),
            "string",
            [("31.02.2023", 0)],
        )


def test_non_finite_numbers(check):
    non_finite = [None, math.nan, math.inf, -math.inf]
    check(
        numbers.is_finite,
        "double",
        [(-1e308, True), *[(value, False) for value in non_finite]],
    )
    check(
        numbers.finite_or_zero,
        "double",
        [(-2.0, -2.0), *[(value, 0.0) for value in non_finite]],
    )
    check(numbers.floor_at_zero, "double", [(-2.0, 0.0), (3.0, 3.0), (None, None)])


def test_node_parent_and_depth(check):
    cases = [("T", None), ("T/1/é", "T/1"), ("T//5", "T/"), ("/", ""), ("", None)]
    check(node_ids.parent_of, "string", cases)
    check(
        node_ids.depth_of, "string", [(node, node.count("/") + 1) for node, _ in cases]
    )


def test_null_key_yields_null_node_id_instead_of_parent_id(check):
    check(
        lambda shop_id: node_ids.node_id(F.lit("T"), shop_id),
        "bigint",
        [(-7, "T/-7"), (None, None)],
    )


def test_is_numbered_path(check):
    valid = ["Total/0/0", f"Total/12/{'9' * 18}"]
    invalid = [
        "Total/1",
        "Total/01/2",
        "Total/1/2 ",
        "Total/1/2\n",
        "total/1/2",
        f"Total/1/{'9' * 19}",
    ]
    check(
        node_ids.is_numbered_path,
        "string",
        [(node, node in valid) for node in valid + invalid],
    )


def test_node_ids_split_into_typed_keys(check):
    key_schema = StructType.fromDDL("total string, shop_id bigint, item_id bigint")
    cases = [("T/2/10", ("T", 2, 10)), ("T/2", ("T", 2, None))]
    check(
        lambda node: F.struct(*node_ids.split_node_id(node, key_schema)),
        "string",
        cases,
    )


def test_labels_are_sanitized_to_single_path_segments(check):
    cases = [(" A/b ", "A-b"), ("\tÉ", "\tÉ"), ("  ", "unknown"), (None, "unknown")]
    check(node_ids.as_trimmed_segment, "string", cases)
    check(
        node_ids.as_segment, "string", [(" A/b ", " A-b "), ("", ""), (None, "unknown")]
    )


def test_csv_field_parsing(check):
    # The malformed lines are synthetic test data.
    cases = [("a,, b,", ["a", "", " b", ""]), ('"a,""b""",,""', ['a,"b"', "", ""])]
    cases += [('"",', ["", ""])]
    cases += [(line, None) for line in ('a"b', '"a"b', '"a', ' "a"', '"a" ,b', '"""')]

    def parse_fields(line):
        return F.transform(csv_lines.split_fields(line), csv_lines.unquote)

    check(parse_fields, "string", cases)


def test_concat_chunks_zero_fills_gaps_and_both_ends(check):
    def get_chunk_date(chunk_index, day_offset=0):
        return dt.date(1970, 1, 1) + dt.timedelta(chunk_index * 16 + day_offset)

    def concat_over_range(chunks):
        return stretches.concat_chunks(
            chunks, F.lit(get_chunk_date(-1, 14)), F.lit(get_chunk_date(1, 2))
        )

    values = list(range(1, 17))
    cases = [
        (
            [(get_chunk_date(-1), values), (get_chunk_date(1), values)],
            [15, 16, *[0] * 16, 1, 2, 3],
        ),
        ([(get_chunk_date(0), values)], [0, 0, *values, 0, 0, 0]),
        ([], [0] * 21),
    ]
    check(concat_over_range, "array<struct<start: date, y: array<double>>>", cases)


def test_quantiles_interpolate(check):
    cases = [([1.0], 1.0), ([0.0, 4.0], 1.0), ([0.0, 2.0, 3.0, 5.0, 9.0], 2.0)]
    check(lambda values: arrays.sorted_quantile(values, 0.25), "array<double>", cases)
