"""Tests for reading yearly CSV files. The malformed and unusually quoted files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from casewatch.errors import MissingColumnError, MissingInputError, UnclosedQuoteError
from casewatch.layout import MISSING_TOKENS, REQUIRED_COLUMNS
from casewatch.operators.file_checks import record_audit
from casewatch.plans.ingest import land_cases
from casewatch.sources import csv_pieces
from casewatch.sources.csv_text import BLOCK_BYTES, decode_cases
from casewatch.sources.files import list_files
from casewatch.sources.yearly_csv import read_yearly_files, unpack_yearly_files
from tests.builders import HEADER, make_case, make_csv, read_all_files, write_files
from tests.comparing import sort_nulls_last, sorted_rows

REQUIRED_HEADERS = [name.upper() for name in REQUIRED_COLUMNS]
SINGLE_LINE_VALUES = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    '\\"',
    "#",
    "São",
    "NA",
    "na",
    "",
    "\t",
    "null",
]
MULTILINE_VALUES = [
    "two\nlines",
    "two\r\nlines",
    "\n",
    "gap\n\ngap",
    "cr\rinside",
    ',\n",',
    '\n""\n',
    "\r",
    "a\r",
]


def generate_random_csv(
    rng: random.Random, values: list[str]
) -> tuple[str, list[tuple]]:
    """Return CSV text with a random layout and dialect, and each record's expected values for the HEADER columns."""
    header = REQUIRED_HEADERS + rng.choices(
        [*HEADER, "EXTRA", "febre", " FEBRE", "", "A,B"], k=rng.randint(0, 50)
    )
    rng.shuffle(header)
    field_counts = [len(header)] * 4 + [2, len(header) - 1, len(header) + 3]
    records = [
        rng.choices(values, k=rng.choice(field_counts))
        for _ in range(rng.randint(0, 12))
    ]
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])

    def encode_field(value: str) -> str:
        needs_quotes = set(value) & set(',"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    text = rng.choice(["", "\ufeff"]) + rng.choice(["", "", *line_endings])
    for record in [header, *records]:
        text += ",".join(map(encode_field, record)) + rng.choice(
            line_endings
        ) * rng.choice([1, 1, 2])
    expected = []
    for record in records:
        raw_values = [
            record[header.index(name)] if name in header[: len(record)] else ""
            for name in HEADER
        ]
        expected.append(
            tuple(None if value in MISSING_TOKENS else value for value in raw_values)
        )
    return rng.choice([text, text.rstrip("\r\n")]), expected


@pytest.mark.parametrize(
    "options", [{}, {"split_above": 900}, {"split_above": 11}], ids=str
)
def test_random_layouts_and_dialects_round_trip(spark, tmp_path, options):
    rng, expected = random.Random(7), []
    for i in range(120):
        text, records = generate_random_csv(rng, SINGLE_LINE_VALUES + MULTILINE_VALUES)
        write_files(tmp_path, {f"folder_id={i % 3}/CHIKBR{i}.csv": text})
        expected += [(i % 3, f"CHIKBR{i}.csv", *record) for record in records]
    assert sorted_rows(
        read_yearly_files(spark, tmp_path, **options).cases
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize("split_above", [1, 7, 40, 10_000])
def test_carriage_returns_and_repeated_headers_are_preserved_at_any_split_size(
    spark, tmp_path, split_above
):
    header = ",".join(REQUIRED_HEADERS)
    records = {
        '"\r",,1,2\n': ("\r", None, "1", "2"),
        '"a\r",,1,"a\r"\r\n': ("a\r", None, "1", "a\r"),
        f"{header}\n": tuple(REQUIRED_HEADERS),
        'a\rb,\r"c,"d"\re,f\r\r\n': ("a\rb", '\r"c', "d\re", "f\r"),
        "\rshort\n": ("\rshort", None, None, None),
        "1,2,3,last\r": ("1", "2", "3", "last\r"),
    }
    write_files(tmp_path, {"CHIKBR25.csv": f"\r\n{header}\n{''.join(records)}"})
    cases = read_yearly_files(spark, tmp_path, split_above=split_above).cases
    assert sorted_rows(cases, *REQUIRED_COLUMNS) == sort_nulls_last(records.values())
    assert sorted_rows(record_audit(list_files(spark, tmp_path), "file_name")) == [
        ("CHIKBR25.csv", 4, 6, 1, 0, 0)
    ]


def test_large_file_is_split_across_partitions_despite_stray_quotes(spark, tmp_path):
    raw_to_parsed = {
        '5" tall': '5" tall',
        '"1,2,3,4,x\n1,2,3,4,""x"",\n"': '1,2,3,4,x\n1,2,3,4,"x",\n',
        "plain": "plain",
    }
    fields = random.Random(2).choices(list(raw_to_parsed), k=3000)
    lines = [
        ",".join([*REQUIRED_HEADERS, "FEBRE"]),
        *(f"{i},,,,{field}" for i, field in enumerate(fields)),
    ]
    cases = read_yearly_files(
        spark,
        write_files(tmp_path, {"CHIKBR25.csv": "\n".join(lines)}),
        split_above=200,
    ).cases
    assert sorted_rows(cases, "id_municip", "febre") == sorted(
        (str(i), raw_to_parsed[field]) for i, field in enumerate(fields)
    )
    assert (
        cases.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(fields) / 3
    )


def test_unclosed_quote_fails_fast_when_record_exceeds_max_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "MAX_RECORD_BYTES", 1000)
    write_files(
        tmp_path,
        {
            "CHIKBR25.csv": ",".join(REQUIRED_HEADERS)
            + '\n1,2,3,"open\n'
            + "1,2,3,4\n" * 1000
        },
    )
    with pytest.raises(UnclosedQuoteError, match="CHIKBR25.csv"):
        read_yearly_files(spark, tmp_path, split_above=500)


def test_quoted_field_can_span_blocks(spark, tmp_path):
    remark = '1,""x""\n' * (BLOCK_BYTES // 6)
    write_files(
        tmp_path,
        {
            "long.csv": "NU_ANO,DS_OBS\n"
            + ("1,\n" * 20_000 + f'2,"{remark}"\n3,"{remark}",\n') * 2
        },
    )
    cases = decode_cases(
        list_files(spark, tmp_path), ["file_name"], ["nu_ano", "ds_obs"]
    )
    expected_length = len(remark.replace('""', '"'))
    counts = cases.groupBy("nu_ano", length("ds_obs")).count()
    assert sorted_rows(counts) == [
        ("1", None, 40_000),
        ("2", expected_length, 2),
        ("3", expected_length, 2),
    ]


def test_reads_only_matching_file_names_in_root_or_partition_folders(spark, tmp_path):
    included = [
        "CHIKBR25.csv",
        "CHIKBR25 (1)+50%[é].csv",
        "folder_id=4/CHIKBR9:30.csv",
        "folder_id=5/by=a b/CHIKBR25.csv",
    ]
    ignored = [
        "chikbr25.csv",
        "CHIKBR25.CSV",
        "CHIKBR25.csv.part",
        "_staging/CHIKBR25.csv",
        "backup/CHIKBR25.csv",
    ]
    write_files(
        tmp_path,
        {name: make_csv([make_case(febre=name)]) for name in included + ignored},
    )
    assert sorted_rows(
        read_yearly_files(spark, tmp_path).cases, "febre", "folder_id"
    ) == sorted(zip(included, [0, 0, 4, 5]))


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    write_files(
        tmp_path, {"CHIKBR25.csv": make_csv([make_case(febre="São")]).encode("latin-1")}
    )
    assert sorted_rows(read_yearly_files(spark, tmp_path).cases, "febre") == [
        ("S\ufffdo",)
    ]
    assert sorted_rows(
        decode_cases(list_files(spark, tmp_path), ["file_name"]), "febre"
    ) == [("S\ufffdo",)]


def test_raises_when_folder_is_missing_or_has_no_matching_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        read_yearly_files(spark, tmp_path / "absent")
    with pytest.raises(MissingInputError, match="No file"):
        read_yearly_files(spark, tmp_path)


def test_file_missing_required_column_is_rejected_or_raises_in_strict_mode(
    spark, tmp_path
):
    files = {
        "CHIKBR23.csv": "",
        "CHIKBR24.csv": "ID_MUNICIP,ID_MN_RESI\n1,2\n",
        "CHIKBR25.csv": make_csv([make_case()]),
    }
    folder = write_files(tmp_path / "in", files)
    landed = land_cases(spark, folder, tmp_path / "table")
    assert sorted_rows(landed.rejected) == [
        (0, "CHIKBR23.csv", "ID_MUNICIP"),
        (0, "CHIKBR24.csv", "SEM_PRI"),
    ]
    assert sorted_rows(landed.cases, "src_file") == [("CHIKBR25.csv",)]
    files_before = read_all_files(tmp_path / "table")
    with pytest.raises(
        MissingColumnError, match="CHIKBR23.csv lacks the required column ID_MUNICIP"
    ):
        land_cases(spark, folder, tmp_path / "table", strict=True)
    assert read_all_files(tmp_path / "table") == files_before


def test_land_cases_overwrites_table_even_when_result_is_empty(spark, tmp_path):
    land_cases(
        spark,
        write_files(tmp_path / "in", {"CHIKBR25.csv": make_csv([make_case()])}),
        tmp_path / "table",
    )
    landed = land_cases(
        spark,
        write_files(tmp_path / "in", {"CHIKBR25.csv": "A;B\n1;2\n"}),
        tmp_path / "table",
    )
    assert landed.cases.isEmpty()


def test_unpack_rejects_path_traversal_in_file_name(spark, tmp_path):
    packed_files = spark.createDataFrame(
        [(1, 1, "CHIKBR/../../../../outside.csv", b"x")],
        "file_id long, folder_id long, file_name string, content binary",
    )
    with pytest.raises(Exception, match="not a file name"):
        unpack_yearly_files(packed_files, tmp_path / "inside")
    assert read_all_files(tmp_path) == {}
