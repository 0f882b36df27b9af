"""Small synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "It's they'll we'VE o'clock ' 's",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul \u212a 日本語のテキスト 😀😀 e\u0301",
    "wide\u00a0space\u3000and\u2028lines\x85 \x1c nul\x00byte  \n\n  end  ",
    "a <|endoftext|>  <|endoftext|>b <|endoftext",
    "1234567890 ٣٤٥ ½ !!!??? ---",
    "a" * 3000,
    " " * 700 + "x",
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = "id digest score n_tokens n_words row words spans host rule size label count found a.b".split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly delete, replace or swap words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words) - 1)
        left, right = words[i : i + 2]
        words[i : i + 2] = rng.choice(
            [[left], [f"x{rng.randrange(9)}", right], [right, left]]
        )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with the constant value "mine" to test that an operator handles column name collisions."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ID, which must be the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def plan_uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
