from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from martwright.functions import dates, documents, money, rules, text
from tests.builders import at


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected output) pairs."""

    def assert_outputs(column_fn, input_type: str, cases: list[tuple]) -> None:
        input_df = spark.createDataFrame(
            [case[:1] for case in cases], f"x {input_type}"
        )
        assert [
            tuple(row) for row in input_df.select("x", column_fn(col("x"))).collect()
        ] == cases

    return assert_outputs


def test_local_time_ignores_session_time_zone_dst(check):
    cases = [
        (at("2020-03-07 21:00:00.999"), "2020-03-08 02:30:00"),
        (at("2020-03-08 02:30:00"), "2020-03-08 08:00:00"),
        (None, None),
    ]
    check(dates.local_text, "timestamp_ntz", cases)
    timestamp_cases = [
        (utc, local_text and at(local_text)) for utc, local_text in cases
    ]
    check(dates.local_seconds, "timestamp_ntz", timestamp_cases)


def test_floor_to_rounds_down_before_epoch(check):
    cases = [(at("1969-12-31 23:59:59.5"), at("1969-12-31 23:00"))]
    check(lambda x: dates.floor_to(x, timedelta(hours=1)), "timestamp_ntz", cases)


def test_local_date_from_epoch_millis_rolls_over_at_1830_utc(check):
    cases = [
        (66_599_999, date(1970, 1, 1)),
        (66_600_000, date(1970, 1, 2)),
        (2**63 - 1, None),
    ]
    check(lambda x: dates.local_date(dates.from_millis(x)), "bigint", cases)


def test_week_labels_at_year_boundary(check):
    days = [date(2021, 1, 1), date(2019, 12, 30), date(2019, 1, 2)]
    check(dates.week_label, "date", list(zip(days, ["2021/53", "2019/1", "2019/1"])))
    iso_year_cases = list(zip(days, ["2020/53", "2020/1", "2019/1"]))
    check(lambda x: dates.week_label(x, iso_year=True), "date", iso_year_cases)


def test_months_before_crosses_year_boundary():
    assert dates.months_before(date(2021, 2, 28), 2) == date(2020, 12, 1)
    assert dates.months_before(date(2021, 2, 1), 13) == date(2020, 1, 1)


def test_decimal_number_parses_only_decimal_strings(check):
    valid_cases = [("7", 7.0), ("-0.5", -0.5), ("1.25E7", 1.25e7)]
    invalid_inputs = ["", "x1", "6 pcs", "NaN", "Infinity", "7d", " 7", "7\n", None]
    check(
        documents.decimal_number,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_is_json_object_accepts_only_valid_objects(check):
    # The malformed documents are synthetic test data.
    valid = ["{}", ' {"a":[1]}\n', """{"it's":1}""", """{"a":"it's","a":2}"""]
    valid.append('{"a":"%s"}' % ("\\n" * 50_000))
    invalid = [
        '{"a"',
        "[]",
        "7",
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{},0]",
        "{'a':1}",
        '{"a":"\t"}',
    ]
    invalid += [
        "{},0] {}",
        "{}] {}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\\x"}',
    ]
    invalid += [
        '{"a":[1,]}',
        '{"a":[,1]}',
        '{"a":1"b":2}',
        '{"a":[1}',
        '{"a":-}',
        '{"a":truex}',
    ]
    check(
        documents.is_json_object, "string", [(x, x in valid) for x in valid + invalid]
    )


def test_malformed_json_returns_null_fields(check):
    # The malformed documents are synthetic test data.
    invalid = [
        "{'a':'x'}",
        '{"a":"x"}}x',
        '{"a":"x"} {}',
        '{"a":"x"},0] {}',
        '{"a":"x","b":}',
        None,
    ]
    cases = [(text, None) for text in invalid] + [("""{"a":"it's","a":2}""", "it's")]
    check(lambda x: documents.json_field(x, "a"), "string", cases)
    check(lambda x: documents.json_fields(x, value="a")[0], "string", cases)


def test_json_field_preserves_number_formatting(check):
    values = ["7.50", "12345678.5", "1e3", "-0", "7", "true", '[1.50,"2",{"b":-1E-2}]']
    cases = [('{"1\\"2":3,"a":%s}' % value, value) for value in values]
    check(
        lambda x: documents.json_field(x, "a"),
        "string",
        [*cases, ('{"a":"7.50"}', "7.50")],
    )


def test_named_time_zone_applies_dst(check):
    cases = [
        (at("2020-03-29 00:59:59"), "2020-03-29 01:59:59"),
        (at("2020-03-29 01:00:00"), "2020-03-29 03:00:00"),
    ]
    check(lambda x: dates.local_text(x, "Europe/Berlin"), "timestamp_ntz", cases)
    negative_offset_cases = [(at("2020-03-29"), "2020-03-28 20:30:00")]
    check(
        lambda x: dates.local_text(x, "-03:30"), "timestamp_ntz", negative_offset_cases
    )


def test_sparse_json_field_matches_unicode_escaped_key(check):
    cases = [
        ('{"a":{"id":7}}', "7"),
        ('{"a":{"\\u0069d":"8"}}', "8"),
        ('{"a":{}}', None),
    ]
    check(lambda x: documents.sparse_json_field(x, "a.id"), "string", cases)


def test_first_element_distinguishes_json_null_from_string_literal(check):
    cases = [("[null]", None), ('["null"]', "null"), ("[]", None), ("[7]", "7")]
    check(documents.first_element, "string", cases)


def test_paise_to_rupees_round_trip_is_lossless(check):
    amounts = [1, -29, 1999, 20_000_001, 123_456_789_012_345]
    check(
        lambda x: money.paise(money.paise_to_rupees(x)),
        "bigint",
        list(zip(amounts, amounts)),
    )


def test_list_totals_skip_nulls(check):
    check(money.list_total, "array<bigint>", [([1, None, 2], 3), ([], 0), (None, 0)])


def test_first_match_short_circuits_on_null_result(check):
    def classify(x):
        return rules.first_match([(x == 1, None), (x > 0, "NO")], default="other")

    check(classify, "int", [(1, None), (2, "NO"), (0, "other"), (None, "other")])


def test_text_normalization(check):
    check(text.one_line, "string", [(" a\r\n\tb ", " ab "), ("", ""), (None, None)])
    check(text.words, "string", [("Café & भंडार-2", ["café", "भंडार", "2"])])
