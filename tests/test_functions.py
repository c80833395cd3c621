"""Unit tests for the symbol, date, rounding and binary codec column functions."""

import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from marketlake.functions import binary, symbols, times
from marketlake.functions.columns import round_to_digits
from marketlake.sources.bar_files import BAR_RECORD
from tests import plain, vendor
from tests.support import day, make_dataframe, time, to_tuples


def evaluate(spark, data_type: str, values, *columns) -> dict:
    """Evaluate the column expressions on each `value` and return a mapping from input to result."""
    rows = to_tuples(
        make_dataframe(
            spark, f"value {data_type}", [(value,) for value in values]
        ).select("value", *columns)
    )
    return {
        value: results[0] if len(results) == 1 else tuple(results)
        for value, *results in rows
    }


def test_symbol_prefix_determines_asset_class_and_price_scale(spark):
    candidates = [
        f"{market}{prefix:03d}001"
        for market in ("sh", "sz", "bj", "hk")
        for prefix in range(1000)
    ]
    candidates += [
        "",
        "sh",
        "sh6",
        "SH600000",
        " sh600000",
        "sh600",
        "sz15x",
        "sh_00",
        "sh%",
    ]

    actual = evaluate(
        spark,
        "string",
        candidates,
        symbols.symbol_class("value"),
        symbols.price_scale("value"),
    )

    assert actual == {
        symbol: (plain.get_asset_class(symbol), plain.get_price_scale(symbol))
        for symbol in candidates
    }
    assert (actual["sh000001"], actual["sz000001"]) == (("index", 100), ("stock", 100))


def test_unprefixed_codes_resolve_only_to_tradable_securities(spark):
    expected = {
        "600000": "sh600000",
        "000001": "sz000001",
        "880001": "bj880001",
        "900936": "sh900936",
    }
    expected |= {
        "200541": "sz200541",
        "510300": "sh510300",
        "399001": None,
        "899050": None,
        "": None,
        None: None,
    }

    assert (
        evaluate(spark, "string", expected, symbols.resolve_code("value")) == expected
    )


def test_market_ids_map_to_symbol_prefixes(spark):
    columns = (
        symbols.market_symbol("value", F.lit("1"), default_market)
        for default_market in (None, "sh")
    )
    expected = {
        0: ("sz1", "sz1"),
        1: ("sh1", "sh1"),
        2: ("bj1", "bj1"),
        3: (None, "sh1"),
        -1: (None, "sh1"),
    }

    assert evaluate(spark, "int", expected, *columns) == expected


def test_rounding_scales_then_rounds_half_away_from_zero(spark):
    expected = {
        0.125: 0.13,
        -0.125: -0.13,
        0.375: 0.38,
        1.005: 1.0,
        2.675: 2.68,
        -0.001: 0.0,
        1e300: 1e300,
        None: None,
    }

    assert evaluate(spark, "double", expected, round_to_digits("value", 2)) == expected


def test_integer_dates_roll_over(spark):
    expected = {
        20250631: day("2025-07-01"),
        20240231: day("2024-03-02"),
        19000101: day("1900-01-01"),
    }
    expected |= dict.fromkeys(
        [18991231, 20251301, 20250001, 20250100, 20250132, 0, 2**32 - 1, None]
    )

    assert (
        evaluate(
            spark,
            "bigint",
            expected,
            times.parse_integer_date("value", first_year=1900),
        )
        == expected
    )


def test_two_digit_years_pivot_after_80(spark):
    expected = {
        "260318": day("2026-03-18"),
        "800101": day("2080-01-01"),
        "810101": day("1981-01-01"),
    }
    expected |= {"990631": day("1999-07-01"), "251301": None, "13": None, "": None}

    assert (
        evaluate(spark, "string", expected, times.parse_short_date("value")) == expected
    )


def test_strict_dates_do_not_roll_over(spark):
    expected = {"20240229": day("2024-02-29")} | dict.fromkeys(
        ["20250229", "00000101", "2025011", "20250101\n", "x"]
    )

    assert (
        evaluate(spark, "string", expected, times.parse_strict_date("value"))
        == expected
    )


def test_timestamps_parse_to_exchange_local_time(spark):
    expected = {
        "2025-03-09 02:30": time("2025-03-09 02:30"),
        "2025-09-19T09:30:00+08:00": time("2025-09-19 09:30"),
        "2025-09-18T23:59:59.25Z": time("2025-09-19 07:59:59.25"),
        "2025-09-18t20:00:00-05:30": time("2025-09-19 09:30"),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-30 09:30",
            "2025-09-19 24:00",
            "2025-09-19",
            "2025-09-19T09:30:00",
            "now",
            "",
        ]
    )

    assert (
        evaluate(spark, "string", expected, times.parse_wall_clock("value")) == expected
    )


def test_decode_gbk_name_stops_at_nul_and_replaces_invalid_bytes(spark):
    padded = "　平安 银行 ".encode("gbk")
    expected = {
        padded + b"\0\xffjunk": "平安 银行",
        padded[:5]: "平�",
        b"\0x": "",
        b"": "",
        None: None,
    }

    assert (
        evaluate(spark, "binary", expected, binary.decode_gbk_name("value")) == expected
    )


def test_unpack_and_pack_records_round_trip(spark):
    record = bytes.fromhex(
        "DE253501 A4450200 92480200 8B3B0200 C03D0200 F8299C4F 1C3F3600 00000100"
    )
    unpacked = binary.unpack_records("value", BAR_RECORD)

    actual = evaluate(
        spark,
        "binary",
        [record + b"rest", None],
        unpacked,
        binary.pack_records(unpacked, BAR_RECORD),
    )

    fields = (20260318, 148900, 149650, 146315, 146880, 5239992320.0, 3555100, 0x10000)
    assert actual == {
        record + b"rest": ([dict(zip(BAR_RECORD.names, fields))], record),
        None: ([], b""),
    }


def test_pack_records_fails_on_field_overflow(spark):
    dtype = binary.build_record_dtype(2, slot=(0, "u2"))

    with pytest.raises(PythonException, match="65536 does not fit"):
        evaluate(
            spark,
            "bigint",
            [65536],
            binary.pack_records(F.expr("array(struct(value AS slot))"), dtype),
        )


def test_zip_is_valid_only_if_all_members_are_intact(spark):
    valid_zip = vendor.make_zip({"a": b"first", "b": b"second"}, zipfile.ZIP_STORED)
    # The corrupt archives are synthetic.
    expected = dict.fromkeys(
        [valid_zip.replace(b"second", b"SECOND"), valid_zip[:-10], b"PK", b"", None],
        False,
    )
    expected |= {valid_zip: True, vendor.make_zip({}): True}

    assert evaluate(spark, "binary", expected, binary.is_valid_zip("value")) == expected


def test_zip_validation_does_not_raise_on_single_byte_corruption(spark):
    valid_zip = vendor.make_zip({"a": b"first" * 20, "名": b"second"})
    offsets = range(len(valid_zip))
    mutated_zips = {
        valid_zip[:offset] + bytes([byte]) + valid_zip[offset + 1 :]
        for offset in offsets
        for byte in (0, 1, 12, 14, 255)
    }

    assert set(
        evaluate(spark, "binary", mutated_zips, binary.is_valid_zip("value")).values()
    ) == {True, False}


def test_rejects_short_cipher_table():
    with pytest.raises(ValueError, match="4168 bytes"):
        binary.decipher_records("content", b"short", 29, 3)
