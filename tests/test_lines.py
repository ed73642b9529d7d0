"""Test line parsing, formatting and text file I/O. The malformed lines are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from earshot.sources import lines
from earshot.sources.tables import LINES_SCHEMA, create_small_df
from earshot.sources.text_files import read_lines, write_lines
from tests import brute_force
from tests.support import assert_rows, plays_table, write_text


def line_table(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), LINES_SCHEMA)


def test_parses_valid_play_lines_and_reports_rejection_reasons(spark):
    texts = [
        "u1\tkey\tRadiohead\t100",
        " u1 \t\t Björk \t0050\textra",
        'u2\t"\t"Muse\\\t-3',
        "u5\tkey\tMuse\tx",
        "u6\tkey\tMuse\t",
        "u7\tkey\tMuse\t\tlate",
    ]
    parsed_df = lines.parse_plays(line_table(spark, texts))
    assert_rows(
        lines.valid_rows(parsed_df).select("user_name", "artist", "plays"),
        [("u1", "Radiohead", 100), ("u1", "Björk", 50), ("u2", '"Muse\\', -3)],
    )
    reasons = {3: "bad_plays", 4: "missing_field", 5: "bad_plays"}
    expected = [
        ("export", line_no, reason, texts[line_no])
        for line_no, reason in reasons.items()
    ]
    assert_rows(lines.malformed_rows(parsed_df, "export"), expected)


def test_short_request_lines_are_split_left_to_right(spark):
    texts = ["".join(parts) for parts in product(["", ":", "::", "a", " "], repeat=5)]
    expected = []
    for line_no, text in enumerate(texts):
        fields = [
            brute_force.trim(field) for field in brute_force.split_fields(text, "::")
        ]
        expected.append(
            (
                line_no,
                fields[0] if fields else "",
                fields[3] if len(fields) > 3 else None,
            )
        )
    parsed_df = lines.parse_requests(line_table(spark, texts))
    valid_artist = F.when(F.isnull("reason"), F.col("artist"))
    assert_rows(parsed_df.select("line_no", "user_name", valid_artist), expected)


def test_prepared_lines_round_trip_special_characters_and_int64_plays(spark, tmp_path):
    rows = [("\ufefffirst", "a", 1), ("tab\tbed", "+ %2B", -2)]
    rows += [("", "", 0), ("%09", '"\\t', 2**31 - 1)]
    doubled_df = (
        plays_table(spark, rows).coalesce(1).withColumn("plays", F.expr("2L * plays"))
    )
    write_lines(doubled_df, lines.format_prepared_line(), str(tmp_path / "base"))
    parsed_df = lines.parse_prepared(
        read_lines(spark, str(tmp_path / "base"), numbered=False)
    )
    expected = [(user, artist, 2 * plays, None) for user, artist, plays in rows]
    assert_rows(parsed_df.select("user_name", "artist", "plays", "reason"), expected)


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    texts = [f"line {i}" if i % 7 else "" for i in range(300)]
    write_text(tmp_path / "b.txt", *texts[100:])
    write_text(tmp_path / "a.txt", *texts[:100])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_rows(read_lines(spark, str(tmp_path)), enumerate(texts, start=1))
