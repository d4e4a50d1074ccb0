import gzip

import pytest
from pyspark.errors import PySparkException

import linkrank
from linkrank.sources.edge_files import read_lines, split_lines, write_lines
from linkrank.sources.replay import round_trip_text_files
from tests.support import LONG_MAX, LONG_MIN, collect_by_key, rows

VALID_LINES = {
    "1 2": (1, 2),
    "1\t2": (1, 2),
    "1 \t\v\f 2 ": (1, 2),
    "1 2 " + "é" * 20_000: (1, 2),
    "+7 -8": (7, -8),
    "-0 " + "0" * 40 + "8 x": (0, 8),
    "2147483648 1": (2**31, 1),
    f"{LONG_MIN} {LONG_MAX}": (LONG_MIN, LONG_MAX),
}

# Synthetic, intentionally malformed lines.
INVALID_LINES = [
    *(
        "",
        " ",
        " 1 2",
        "\t1 2",
        "# c",
        "a b",
        "9",
        "9 ",
        "1,2",
        '"1" "2"',
        "1.0 2",
        "1 2x",
    ),
    *("1 2e3", "1 0x2", "+ 2", "--1 2", "1\u00a02", "1 2\u2028", "1 2\x85", "١ ٢"),
    *(f"{LONG_MAX + 1} 1", f"1 {LONG_MIN - 1}", "9" * 20_000 + " 1"),
]


def test_parse_edges_flags_each_line_as_valid_or_invalid(table):
    lines = table([(line,) for line in [*VALID_LINES, *INVALID_LINES]], "line string")
    expected = {line: (True, *edge) for line, edge in VALID_LINES.items()}
    expected |= dict.fromkeys(INVALID_LINES, (False, None, None))
    assert collect_by_key(linkrank.parse_edges(lines)) == expected


@pytest.mark.parametrize("columns", [["line_id"], ["is_valid"], ["dst"], []])
def test_strict_mode_reports_invalid_line_despite_column_pruning(table, columns):
    lines = table([(1, "a.txt", "1 2"), (2, "a.txt", "1,2")], "edge_lines").repartition(
        2
    )
    with pytest.raises(PySparkException, match="invalid edge line '1,2' in a.txt"):
        linkrank.parse_edges(lines, strict=True).select(*columns).collect()


def test_strict_mode_is_not_bypassed_by_valid_line_filter(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1 2\n9\n")
    with pytest.raises(PySparkException, match="invalid edge line '9' in a.txt"):
        linkrank.read_edge_list(spark, tmp_path, strict=True).count()


def test_read_edge_list_accepts_file_directory_and_uri(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1 2\r\n1 2\n\n3 3")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(b"4\t5\n"))
    all_edges = [(1, 2), (1, 2), (3, 3), (4, 5)]
    assert rows(linkrank.read_edge_list(spark, tmp_path)) == all_edges
    assert rows(linkrank.read_edge_list(spark, tmp_path.as_uri())) == all_edges
    assert rows(linkrank.read_edge_list(spark, tmp_path / "b.tsv.gz", strict=True)) == [
        (4, 5)
    ]


def test_split_lines_accounts_for_every_input_line(spark, tmp_path):
    (tmp_path / "crawl 1+2 100%.txt").write_text("1 2\nbad\n\nbad\n1 2\n")
    with split_lines(read_lines(spark, tmp_path)) as (edges_df, invalid_df):
        assert rows(edges_df) == [(1, 2), (1, 2)]
        errors = [("", "blank"), ("bad", "one_field"), ("bad", "one_field")]
        assert rows(invalid_df) == [("crawl 1+2 100%.txt", *error) for error in errors]


def test_byte_order_mark_invalidates_written_line_at_any_position(
    spark, table, tmp_path
):
    write_lines(table([("\ufeff1 2",)] * 2, "line string").coalesce(1), tmp_path)
    assert rows(linkrank.read_edge_list(spark, tmp_path)) == []


def test_round_trip_preserves_file_names_and_lines(table):
    file_names = [
        "",
        "007",
        "a/b=c.txt",
        "50% +x",
        "_hidden",
        "música 🎵",
        "2024-03-04",
    ]
    lines = sorted(
        (name, line) for name in file_names for line in ("", " 1\t2 ", '"é"')
    )
    assert (
        rows(round_trip_text_files(table(lines, "file_name string, line string")))
        == lines
    )
