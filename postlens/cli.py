"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens import queries
from postlens.corpus import Corpus
from postlens.errors import PostlensError
from postlens.jobs import (
    classify,
    compare,
    ingest,
    measuring,
    profile,
    publish,
    retrain,
    serving,
    translated,
    trees,
    word_lists,
)
from postlens.operators.recipes import RECIPES, STANDARD
from postlens.session import build_session
from postlens.sources.post_files import write_posts
from postlens.sources.store import Store
from postlens.streaming import feed, files, training
from postlens.streaming.sources import read_file_stream

_OPTIONS = {
    "input": {"required": True, "help": "folder of the Parquet input tables"},
    "train-files": {
        "help": "tab-separated post files to read in place of the table train_posts"
    },
    "test-files": {
        "help": "tab-separated post files to read in place of the table test_posts"
    },
    "output": {"required": True, "help": "folder to write to"},
    "model": {"required": True, "help": "folder of the saved model"},
    "inbox": {"required": True, "help": "folder in which files arrive"},
    "recipe": {"choices": RECIPES, "default": STANDARD.name},
    "classifier": {
        "choices": serving.CLASSIFIERS,
        "default": serving.DEFAULT_CLASSIFIER,
    },
    "recipes": {"choices": RECIPES, "nargs": "+", "default": list(RECIPES)},
    "folds": {
        "type": int,
        "help": "number of cross-validation folds, in place of the job's own",
    },
    "by-header": {
        "action": "store_true",
        "help": "find columns by their names in each file's header",
    },
    "recover": {
        "action": "store_true",
        "help": "expect broken quoting and mixed line ends",
    },
    "predictions": {"required": True, "help": "Parquet table of keys and predictions"},
    "labels": {"required": True, "help": "Parquet table of keys and labels"},
    "key": {"default": "row_id", "help": "column that pairs predictions with labels"},
    "max-files": {"type": int, "help": "take at most this many files per run or batch"},
    "every": {
        "help": "keep polling at this interval, such as '1 minute', and do not stop once caught up"
    },
    "nouns": {"help": "text file whose lines start with a noun"},
    "exceptions": {
        "help": "text file whose lines hold an irregular noun form and its lemmas"
    },
    "store": {"required": True, "help": "output folder of a job"},
    "table": {"required": True, "help": "name of a table in the store"},
    "name": {
        "required": True,
        "choices": queries.catalog(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
_CORPUS_OPTIONS = "input train-files test-files"
_STREAM_OPTIONS = "inbox output every max-files"


class CommandContext(argparse.Namespace):
    """Parsed command options, plus the Spark session and accessors for the command's inputs."""

    spark: SparkSession

    def corpus(self) -> Corpus:
        """Return the corpus at ``--input``."""
        return Corpus(
            self.spark,
            self.input,
            getattr(self, "train_files", None),
            getattr(self, "test_files", None),
        )

    def arrivals(self, table: str = "post_feed") -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in ``--inbox``."""
        return read_file_stream(self.spark, self.inbox, table, self.max_files)

    def saved_model(self) -> serving.SavedModel:
        """Load the model from ``--model``."""
        return serving.SavedModel.load(self.spark, self.model)


def _start_training_stream(run: CommandContext) -> StreamingQuery:
    corpus = run.corpus()
    posts = run.arrivals("train_posts")
    return training.train_bayes(
        posts, corpus.lexicon, corpus.table("term_stop_words"), run.output, run.every
    )


def _build_args_with_folds(run: CommandContext) -> tuple:
    return (
        (run.corpus(), run.output, run.folds)
        if run.folds
        else (run.corpus(), run.output)
    )


def _query(run: CommandContext) -> DataFrame:
    return queries.catalog()[run.name](run.spark, run.input)


def _read_store_table(run: CommandContext) -> DataFrame:
    return Store(run.spark, run.store).read(run.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postlens", description="Profile, clean and classify social-media posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        description: str,
        options: str,
        action: Callable[[CommandContext], object],
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(action=action)

    def add_job(
        name: str,
        job: Callable,
        options: str,
        build_args: Callable[[CommandContext], tuple],
    ) -> None:
        description = (job.__doc__ or name).splitlines()[0].replace("``", "")
        add_command(name, description, options, lambda run: job(*build_args(run)))

    add_job(
        "init",
        word_lists.write_starter_tables,
        "output nouns exceptions",
        lambda run: (run.spark, run.output, run.nouns, run.exceptions),
    )
    for name, job in {
        "standard": classify.run_standard,
        "lowercase": classify.run_lowercase,
    }.items():
        add_job(name, job, f"{_CORPUS_OPTIONS} output folds", _build_args_with_folds)
    for name, job in {
        "translated": translated.run_translated,
        "no-reposts": classify.run_no_reposts,
        "light": classify.run_light,
        "decision-tree": trees.run_decision_tree,
        "random-forest": trees.run_random_forest,
        "profile": profile.run_profile,
        "compare-models": compare.run_feature_model_menu,
        "holdout": publish.publish_holdout,
    }.items():
        add_job(
            name,
            job,
            f"{_CORPUS_OPTIONS} output",
            lambda run: (run.corpus(), run.output),
        )
    add_job(
        "compare-recipes",
        compare.run_recipe_comparison,
        f"{_CORPUS_OPTIONS} output recipes",
        lambda run: (run.corpus(), run.output, run.recipes),
    )
    add_job(
        "features",
        publish.publish_features,
        f"{_CORPUS_OPTIONS} output recipe",
        lambda run: (run.corpus(), run.output, RECIPES[run.recipe]),
    )
    add_job(
        "train",
        serving.train_and_save,
        f"{_CORPUS_OPTIONS} output recipe classifier",
        lambda run: (
            run.corpus(),
            run.output,
            RECIPES[run.recipe],
            None,
            run.classifier,
        ),
    )
    add_job(
        "score",
        serving.score_feed,
        "input model output",
        lambda run: (run.corpus().table("post_feed"), run.model, run.output),
    )
    add_job(
        "retrain",
        retrain.run_retraining,
        f"{_CORPUS_OPTIONS} inbox output recipe",
        lambda run: (run.corpus(), run.inbox, run.output, RECIPES[run.recipe]),
    )
    add_job(
        "measure",
        measuring.measure_stored,
        "predictions labels output key",
        lambda run: (run.spark, run.predictions, run.labels, run.output, run.key),
    )
    for name, job in {
        "export": write_posts,
        "start-examples": ingest.start_examples,
        "start-posts": ingest.start_current_posts,
    }.items():
        add_job(
            name,
            job,
            "input train-files output",
            lambda run: (run.corpus().train, run.output),
        )
    add_job(
        "load",
        ingest.load_files,
        "inbox output max-files by-header recover",
        lambda run: (
            run.spark,
            run.inbox,
            run.output,
            run.max_files,
            run.by_header,
            run.recover,
        ),
    )
    for name, job in {
        "merge-examples": ingest.merge_examples,
        "upsert-posts": ingest.upsert_posts,
    }.items():
        add_job(
            name,
            job,
            "inbox output max-files",
            lambda run: (run.spark, run.inbox, run.output, run.max_files),
        )
    add_job(
        "stream-load",
        files.load_arriving_files,
        "inbox output every",
        lambda run: (run.spark, run.inbox, run.output, run.every),
    )
    for name, job in {
        "stream-events": feed.count_events,
        "stream-dedup": feed.dedup_texts,
    }.items():
        add_job(
            name,
            job,
            _STREAM_OPTIONS,
            lambda run: (run.arrivals(), run.output, run.every),
        )
    for name, job in {
        "stream-score": feed.score_messages,
        "stream-hourly": feed.count_hourly_fakes,
    }.items():
        add_job(
            name,
            job,
            f"model {_STREAM_OPTIONS}",
            lambda run: (run.arrivals(), run.saved_model(), run.output, run.every),
        )
    add_command(
        "stream-train",
        "Keep a word-count Naive Bayes model current.",
        f"input {_STREAM_OPTIONS}",
        _start_training_stream,
    )
    add_command(
        "query", "Print the result of a ready-made query.", "name input", _query
    )
    add_command(
        "show", "Print a table that a job wrote.", "store table", _read_store_table
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    run = _build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    run.spark = SparkSession.getActiveSession() or build_session()
    try:
        result = run.action(run)
    except PostlensError as error:
        print(f"postlens: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60, vertical=len(result.columns) > 10)
    return 0
