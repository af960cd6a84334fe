import csv
import io
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, floor

from staycast.functions import categories, durations, readings, text
from staycast.functions.draws import uniform_draw
from staycast.functions.sql import case_when, is_in, literal
from staycast.sources.small import create_local_df
from tests.support import at, column, evaluate_expression

SPECIAL_CHAR_TEXT = st.text(alphabet="ab ,\"'\\`${}:%_\n\r\t0ué😀", max_size=8)


class TestDurations:
    def lengths(self, spark, start, end):
        df = create_local_df(
            spark,
            [(start and at(start), end and at(end))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        duration_funcs = (
            durations.seconds_between,
            durations.hours_between,
            durations.duration_hours,
        )
        return tuple(
            df.repartition(1)
            .select(*(func("a", "b") for func in duration_funcs))
            .first()
        )

    def test_only_duration_hours_truncates_seconds(self, spark):
        assert self.lengths(spark, "2016-01-01", "2016-01-03 05:06:40") == (
            191200,
            191200 / 3600,
            Decimal("53.1"),
        )

    def test_duration_hours_rounds_to_four_decimal_places(self, spark):
        assert self.lengths(spark, "2016-01-01", "2016-01-01 00:01:59.999999")[
            2
        ] == Decimal("0.0167")

    @pytest.mark.parametrize(
        "day", ["2015-03-08", "2015-11-01", "1582-10-10", "9999-12-31"]
    )
    def test_ignores_dst_and_calendar_transitions(self, spark, day):
        assert self.lengths(spark, f"{day} 00:30", f"{day} 02:30")[1] == 2
        assert self.lengths(spark, f"{day} 02:30", f"{day} 04:30")[1] == 2

    def test_preserves_fractional_seconds_and_sign(self, spark):
        assert (
            self.lengths(spark, "2016-01-01 00:00:01.000001", "2016-01-01")[0]
            == -1.000001
        )

    def test_null_timestamp_returns_nulls(self, spark):
        assert self.lengths(spark, "2016-01-01", None) == (None, None, None)


class TestCategories:
    CODES = ("0412", "0512", "0012", "17", "9904", "", None)

    def test_full_codes_outside_chapter_ranges_use_fallback_category(self, spark):
        assert evaluate_expression(
            spark, categories.procedure_category("x"), self.CODES
        ) == [1, 18, 18, 4, 18, 18, 18]

    def test_prefix_mode_maps_codes_to_correct_chapter(self, spark):
        by_prefix = categories.procedure_category("x", "prefix")
        assert evaluate_expression(spark, by_prefix, self.CODES) == [
            1,
            1,
            0,
            4,
            17,
            18,
            18,
        ]

    def test_race_group_uses_first_matching_pattern(self, spark):
        races = ["WHITE - HISPANIC", "CAUCASIAN", "white", "", None]
        expected = ["Hispanic/Latino", "Asian", "Other", "Other", None]
        assert evaluate_expression(spark, categories.group_race("x"), races) == expected

    def test_uncommon_languages_become_other(self, spark):
        languages = ["Spanish", " Spanish", "ENGLISH", None]
        assert evaluate_expression(
            spark, categories.group_language("x"), languages
        ) == ["Spanish", "Other", "Other", None]

    def test_unmapped_services_pass_through(self, spark):
        services = ["CMED", "PSYCH", "med", None]
        assert evaluate_expression(spark, categories.group_service("x"), services) == [
            "Medical",
            "PSYCH",
            "med",
            None,
        ]


class TestReadings:
    def test_parses_plain_decimals(self, spark):
        inputs = ["24.6", " 72. ", "+.5", "-1"]
        assert evaluate_expression(spark, readings.parse_number("x"), inputs) == [
            24.6,
            72,
            0.5,
            -1,
        ]

    def test_invalid_numbers_return_null(self, spark):
        inputs = ["", ".", "27,4", "1e2", "NaN", "70\n", "\t70", "６８", "7d", None]
        assert set(evaluate_expression(spark, readings.parse_number("x"), inputs)) == {
            None
        }

    def test_invalid_numbers_raise_in_error_mode(self, spark):
        assert evaluate_expression(
            spark, readings.parse_number("x", "error"), ["1", None]
        ) == [1, None]
        with pytest.raises(PySparkException, match="not a number: tall"):
            evaluate_expression(spark, readings.parse_number("x", "error"), ["tall"])

    def test_parses_systolic_and_diastolic_independently(self, spark):
        pressures = array(*readings.parse_blood_pressure("x"))
        inputs = ["120/80", "120", "/70", "118/76/64", "96/palp"]
        assert evaluate_expression(spark, pressures, inputs) == [
            [120, 80],
            [120, None],
            [None, 70],
            [118, 76],
            [96, None],
        ]

    def test_mean_arterial_pressure_rounds_half_away_from_zero(self, spark):
        pairs = [
            [120, 80],
            [121, 80],
            [120.015, 75],
            [-0.015, 0],
            [120, None],
            [3e20, 0.5],
        ]
        means = evaluate_expression(
            spark,
            readings.mean_arterial_pressure("x[0]", "x[1]"),
            pairs,
            "array<double>",
        )
        assert means == [93.33, 93.67, 90.01, -0.01, None, pytest.approx(1e20)]


class TestText:
    @settings(max_examples=15, deadline=None, database=None)
    @given(
        records=st.lists(
            st.lists(SPECIAL_CHAR_TEXT, min_size=2, max_size=5),
            min_size=20,
            max_size=40,
        )
    )
    def test_csv_records_round_trip(self, spark, records):
        lines = []
        for record in records:
            buffer = io.StringIO()
            csv.writer(buffer).writerow(record)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        assert (
            evaluate_expression(spark, text.parse_csv_fields(col("x")), lines)
            == records
        )

    def test_malformed_quotes_and_unquoted_newlines_return_null(self, spark):
        # Synthetic, deliberately malformed CSV lines.
        lines = ['a,"b', 'a"b,c', '"a"b,c', '"a" ,b', "a\nb,c", "a,b\n"]
        assert evaluate_expression(spark, text.parse_csv_fields(col("x")), lines) == [
            None
        ] * len(lines)

    def test_parses_large_quoted_field_without_truncation(self, spark):
        line = '1,"' + 'x"",' * 100_000 + '"'
        assert evaluate_expression(spark, text.parse_csv_fields(col("x")), [line]) == [
            ["1", 'x",' * 100_000]
        ]

    def test_parses_only_valid_timestamps(self, spark):
        valid = ["2016-02-29", "2015-03-08 02:30:00"]
        invalid = [
            "2015-02-29",
            "2015-01-01 24:00:00",
            "2015-1-1",
            "2015-01-01T10:00:00",
            " 2015-01-01",
            "0000-01-01",
        ]
        assert evaluate_expression(
            spark, text.parse_timestamp(col("x")), valid + invalid
        ) == [*map(at, valid), *[None] * len(invalid)]

    def test_parses_only_32_bit_integers(self, spark):
        inputs = ["-2147483648", "+007", "2147483648", "1.0", " 1"]
        assert evaluate_expression(spark, text.parse_integer(col("x")), inputs) == [
            -(2**31),
            7,
            None,
            None,
            None,
        ]


class TestSql:
    @settings(max_examples=15, deadline=None, database=None)
    @given(texts=st.lists(SPECIAL_CHAR_TEXT, min_size=20, max_size=40))
    def test_string_literals_round_trip(self, spark, texts):
        texts = [*texts, "${spark.master}", "$12", "' OR ''='", "\\u0041", "-- /*"]
        assert (
            spark.range(1)
            .selectExpr(f"array({', '.join(map(literal, texts))})")
            .first()[0]
            == texts
        )

    def test_empty_lists_are_valid(self, spark):
        assert spark.range(1).selectExpr(
            is_in("id", []), case_when([], otherwise=7)
        ).first() == (False, 7)


class TestDraws:
    def test_uniform_draws_are_evenly_distributed(self, spark):
        bucket_counts = Counter(
            column(
                spark.range(20_000).select(
                    floor(uniform_draw("id", 1) * 10).alias("n")
                ),
                "n",
            )
        )
        assert sorted(bucket_counts) == list(range(10))
        assert all(abs(count - 2_000) < 200 for count in bucket_counts.values())
