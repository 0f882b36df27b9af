"""Tests for running jobs through the CLI using only input and output paths."""

import shutil

import pytest

from postlens.cli import main
from postlens.sources.store import Store
from postlens.sources.tables import read_table
from tests.support import assert_same_rows, rows


def test_scoring_requires_only_model_and_feed(spark, awkward, tmp_path):
    model_dir, inbox_dir, batch_dir, stream_dir = (
        str(tmp_path / name) for name in ("model", "inbox", "batch", "stream")
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward}/post_feed.parquet", inbox_dir)
    assert (
        main(
            [
                "train",
                "--input",
                awkward,
                "--output",
                model_dir,
                "--recipe",
                "lowercase",
            ]
        )
        == 0
    )
    assert (
        main(
            ["score", "--input", inbox_dir, "--model", model_dir, "--output", batch_dir]
        )
        == 0
    )
    assert (
        main(
            [
                "stream-score",
                "--inbox",
                inbox_dir,
                "--model",
                model_dir,
                "--output",
                stream_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        *(
            rows(Store(spark, output_dir).read("predictions"))
            for output_dir in (batch_dir, stream_dir)
        )
    )


def test_exported_files_can_be_loaded(spark, corpus, awkward, tmp_path):
    assert (
        main(["export", "--input", awkward, "--output", str(tmp_path / "files")]) == 0
    )
    assert (
        main(
            [
                "load",
                "--inbox",
                str(tmp_path / "files"),
                "--output",
                str(tmp_path / "loaded"),
            ]
        )
        == 0
    )
    assert (
        Store(spark, str(tmp_path / "loaded")).read("posts").count()
        == corpus.train.count()
    )


def test_light_command_requires_only_post_files_and_starter_word_lists(
    spark, awkward, tmp_path
):
    word_lists_dir, posts_dir, nouns_path, exceptions_path, output_dir = (
        str(tmp_path / name) for name in ("lists", "posts", "n", "i", "output")
    )
    (tmp_path / "n").write_text("  a comment\nshark n 1\n\ngoose\nshark\n")
    (tmp_path / "i").write_text("geese goose\naxes ax axis\n")
    assert (
        main(
            [
                "init",
                "--output",
                word_lists_dir,
                "--nouns",
                nouns_path,
                "--exceptions",
                exceptions_path,
            ]
        )
        == 0
    )
    assert rows(read_table(spark, word_lists_dir, "noun_lemmas")) == [
        ("goose",),
        ("shark",),
    ]
    assert rows(read_table(spark, word_lists_dir, "noun_exceptions")) == [
        ("axes", "ax"),
        ("axes", "axis"),
        ("geese", "goose"),
    ]
    assert main(["export", "--input", awkward, "--output", posts_dir]) == 0
    assert main(["light", "--input", word_lists_dir, "--output", output_dir]) == 1
    assert (
        main(
            [
                "light",
                "--input",
                word_lists_dir,
                "--train-files",
                posts_dir,
                "--test-files",
                posts_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert Store(spark, output_dir).read("metrics").first().accuracy_percent > 60


def test_query_prints_result(spark, awkward, capsys):
    assert main(["query", "--name", "table_shapes", "--input", awkward]) == 0
    assert "n_nulls" in capsys.readouterr().out


def test_handled_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["show", "--store", str(tmp_path), "--table", "metrics"]) == 1
    assert "no completely written table 'metrics'" in capsys.readouterr().err


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "stream-hourly" in capsys.readouterr().out
