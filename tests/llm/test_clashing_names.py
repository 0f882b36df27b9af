"""Test that operator output columns overwrite same-named input columns in place, without changing the results."""

import pytest
from pyspark.sql.functions import lit

from postlens.llm import byte_bpe
from postlens.llm.decontamination import find_contamination
from postlens.llm.licenses import scan_licenses
from postlens.llm.queries import RANKS, TOKENIZER
from postlens.llm.secrets import scan_secrets
from postlens.llm.tables import resolve_tokenizer_path
from postlens.llm.token_counts import count_tokens
from postlens.llm.toxicity import ToxicityModel
from postlens.llm.url_reputation import classify_urls
from tests.support import create_df, rows


def _score(table):
    weights = create_df(
        table.sparkSession, "term string, weight double", [("mit", 1.0), (None, 0.0)]
    )
    return ToxicityModel.from_table(weights).score(table)


OPERATORS = {
    "token counts": lambda table: count_tokens(
        table, resolve_tokenizer_path(TOKENIZER)
    ),
    "toxicity": _score,
    "urls": lambda table: classify_urls(table, table.selectExpr("url", "true AS bad")),
    "byte pairs": lambda table: byte_bpe.decode(
        byte_bpe.encode(table, resolve_tokenizer_path(RANKS)),
        resolve_tokenizer_path(RANKS),
    ),
    "licences": scan_licenses,
    "contamination": lambda table: find_contamination(
        table, table.selectExpr("1 AS item_id", "text")
    ),
    "secrets": lambda table: scan_secrets(table, "url", "url"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_columns_overwrite_same_named_input_columns(spark, name):
    # The password is a dummy test value.
    input_df = create_df(
        spark,
        "url string, text string",
        [("http://a.org/", "MIT License, password=Zq7Rk2Vw9Lm4")],
    )
    expected_df = OPERATORS[name](input_df)
    added_columns = [
        column for column in expected_df.columns if column not in input_df.columns
    ]
    actual_df = OPERATORS[name](
        input_df.withColumns(dict.fromkeys(added_columns, lit("mine")))
    )
    assert (
        added_columns
        and actual_df.dtypes == expected_df.dtypes
        and rows(actual_df) == rows(expected_df)
    )
