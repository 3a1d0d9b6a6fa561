"""Test ingestion of raw text lines. The malformed lines are synthetic test data."""

import gzip

import pytest
from reelrank.plans import ingest
from reelrank.session import overridden
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.text import read_text_lines
from tests.messy_tables import messy_tables
from tests.support import collect_sorted_rows, write_tables


def test_titles_are_preserved_verbatim(spark, tmp_path):
    lines = [
        "1::Café, The: Tale (2001)::Comedy",
        '2::"Quoted" Film ::Drama',
        "3::Left::Right::War",
        "5::::Drama",
        "6",
    ]
    (tmp_path / "catalog.txt").write_text("\n".join(lines), encoding="utf-8")
    loaded = ingest.load_items(
        spark, str(tmp_path), files=str(tmp_path / "catalog.txt")
    ).drop("line_id")
    assert collect_sorted_rows(loaded) == [
        (1, "Café, The: Tale (2001)"),
        (2, '"Quoted" Film '),
        (3, "Left"),
        (5, ""),
    ]


@pytest.mark.parametrize(
    "job, table, folder",
    [
        (ingest.load_ratings, "rating_lines", "loaded_ratings"),
        (ingest.load_items, "movie_lines", "loaded_items"),
    ],
)
def test_every_line_is_loaded_or_quarantined_once(
    spark, messy_dir, output, job, table, folder
):
    loaded = job(spark, messy_dir, output.path)
    quarantined = (output / folder / "version=0/quarantine").read()
    assert quarantined.count() == quarantined.dropna().count() > 0
    line_ids = loaded.select("line_id").union(quarantined.select("line_id"))
    assert collect_sorted_rows(line_ids) == [row[:1] for row in messy_tables()[table]]


@pytest.mark.parametrize("job", [ingest.load_ratings, ingest.load_items])
def test_strict_mode_accepts_empty_input(spark, empty_dir, tmp_path, job):
    (tmp_path / "empty.txt").touch()
    assert job(spark, empty_dir, strict=True).count() == 0
    assert (
        job(spark, empty_dir, strict=True, files=str(tmp_path / "empty.txt")).count()
        == 0
    )


def test_plain_and_gzipped_text_files(spark, tmp_path, output):
    source_dir = tmp_path / "delivery"
    source_dir.mkdir()
    (source_dir / "a é+%.txt").write_text("1::1::1\r\nbroken\n")
    (source_dir / "b.txt.gz").write_bytes(
        gzip.compress(b"2::2::2\n\n3::3::3" + b"\n4::4::4" * 50)
    )
    loaded = ingest.load_ratings(
        spark, str(tmp_path), output.path, files=str(source_dir)
    )
    assert [row[1] for row in collect_sorted_rows(loaded)] == [1, 2, 3] + [4] * 50
    quarantined = (
        (output / "loaded_ratings/version=0/quarantine").read().drop("line_id")
    )
    assert collect_sorted_rows(quarantined) == [
        ("a é+%.txt", "broken", "too_few_fields"),
        ("b.txt.gz", "", "blank"),
    ]


def test_line_ids_preserve_file_order_across_input_partitions(spark, tmp_path):
    lines_by_file = {
        "a": [""] * 700 + [str(n) for n in range(300)],
        "b": ["x", "y"],
        "c": [str(n) for n in range(900)],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = collect_sorted_rows(read_text_lines(spark, str(tmp_path)))
    assert [row[1:] for row in rows] == [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    assert len({row[0] for row in rows}) == len(rows)


@pytest.mark.parametrize("as_table", [False, True])
def test_signup_batch_is_written_with_ratings_schema(spark, tmp_path, output, as_table):
    input_dir = write_tables(
        tmp_path, movies=[(item,) for item in range(10)], ratings=[(1, None, None)]
    )
    rows = [(user, item, 1) for user in (0, 1) for item in range(10)]
    batch = (
        create_dataframe(spark, rows, "user_id INT, item_id INT, rating INT")
        if as_table
        else rows
    )
    report = ingest.new_user_ratings(spark, input_dir, output.path, batch)
    assert collect_sorted_rows(report) == [
        (0, 10, 0, 0, 10, False, True),
        (1, 10, 0, 0, 10, True, False),
    ]
    stored_ratings = (output / "signup_ratings/version=0").read()
    assert stored_ratings.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
    ]
    assert collect_sorted_rows(stored_ratings) == rows
