"""A small corpus of edge cases. Every post, handle and link in it is synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from postlens.schema import POST_COLUMNS
from postlens.sources.post_files import HEADER_TO_COLUMN
from tests.support import write_table

VIRAL_TEXT = "Sharks in the streets of the cities"

# Deliberately malformed fragments that are concatenated at random.
NOISE_TOKENS = (
    "http://t.example/a1",
    "http:\\/\\/t.example\\/b",
    "http",
    "xhttps://y",
    "HTTP://Z",
    "\\/",
    "\\/pic",
    "@",
    "@:",
    "@usér_9",
    "a@b.example",
    "&amp;",
    "&gt;",
    "&",
    "\\&amp;n",
    "\\n",
    "\n",
    "\r",
    "\r\n",
    "\t",
    " ",
    "  ",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "​",
    "　",
    "﻿",
    "\x00",
    '"',
    '""',
    "'",
    "...",
    ":",
    "#",
    "#rt",
    "#RP",
    "RT",
    "\bRT\b",
    "via @",
    "rt: @",
    "2012",
    "٣٧",
    "²",
    "😱",
    "❤️",
    "🤔",
    "🇫🇷",
    "東京",
    "한국",
    "İstanbul",
    "ΟΔΟΣ ",
    "Straße",
    "é",
    "𝐀𝐁",
    "_",
    "NA",
    "null",
    "the",
    "The",
    "geese",
    "glasses",
    "firemen",
    "wolves",
    "axes",
    "s",
    "men",
)
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " ",
    "\n",
    "NA",
    "null",
    "http://t.example/only",
    '"',
    '"quoted" start',
    "\\",
    "a\tb\r",
)
EDGE_CASE_LABELS = (None, "", "Fake", "Humor", "fake_photo", "real ", "unverified")
IMAGE_IDS = (
    "sandyA_img_1",
    "sandyA_img_2",
    "flood_img_1,sandy_img_3",
    "Flood_img_1",
    " flood_1",
    "_x",
    "plain",
    "",
    None,
)
FILE_NAMES = (
    "b.tsv",
    "_hidden.tsv",
    "a b+c%20.tsv",
    "dir/x:y=[1]*{2}?.tsv",
    "ünï.tsv.gz",
    "header only.tsv",
    "",
)
ALPHABETS = {
    "en": "aeiostnrhl",
    "de": "äeüschtzrn",
    "ru": "аеиостнрыл",
    "ja": "東京のはかき",
    "N/A": "ξψω",
}


class _CorpusGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.shared, self.fake, self.real = (
            [self.word() for _ in range(n)] for n in (120, 60, 60)
        )

    def word(self, lang: str = "en") -> str:
        return "".join(
            self.random.choices(ALPHABETS[lang], k=self.random.randint(3, 7))
        )

    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random.random() < null_rate else value

    def text(self, label: str | None) -> str | None:
        rng = self.random
        if rng.random() < 0.33:
            return f"{VIRAL_TEXT} http://t.example/{rng.randrange(50)}"
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_TEXTS)
        label_vocab = (
            self.real if (label == "real") == (rng.random() < 0.9) else self.fake
        )
        words = [
            *rng.choices(label_vocab, k=2),
            *rng.choices(self.shared, k=3),
            self.word(rng.choice([*ALPHABETS])),
        ]
        words += rng.choices(
            ("storm", "storms", "Storm", "rain", words[0]), k=rng.randint(0, 2)
        )
        words += [
            "".join(rng.choices(NOISE_TOKENS, k=rng.randint(1, 3)))
            for _ in range(rng.randint(0, 2))
        ]
        rng.shuffle(words)
        return " ".join(words * (300 if rng.random() < 0.005 else 1))

    def post(self) -> dict:
        rng = self.random
        label = (
            rng.choice(EDGE_CASE_LABELS)
            if rng.random() < 0.08
            else rng.choice(("real", "real", "fake", "humor"))
        )
        return {
            "post_id": self.maybe(700_000_000_000_000_000 + rng.randrange(500)),
            "post_text": self.text(label),
            "user_id": self.maybe(rng.choice((1, 1, -5, rng.randrange(100)))),
            "image_ids": rng.choice(IMAGE_IDS),
            "username": self.maybe(rng.choice(("", " padded ", "NA", self.word()))),
            "posted_at": None,
            "label": label,
        }

    def posts(self, n: int) -> list[dict]:
        row_ids = [-(2**63), 2**63 - 1, *self.random.sample(range(-50, 3 * n), n - 2)]
        return [{"row_id": row_id, **self.post()} for row_id in row_ids]

    def record(self, post: dict) -> str:
        fields = [
            "" if post[name] is None else str(post[name]).replace("\r", "")
            for name in POST_COLUMNS
        ]
        if (
            fields[1].startswith('"')
            or "\n" in fields[1]
            or ("\t" in fields[1] and '"' in fields[1])
        ):
            fields[1] = '"' + fields[1].replace('"', '""') + '"'
        return "\t".join(fields)

    def lines(self, existing_posts: list[dict]) -> list[dict]:
        malformed_records = (
            "",
            " ",
            "\t".join(HEADER_TO_COLUMN),
            "7.00012E+17\tx",
            "9" * 19,
            "+1\tx",
            "1\tx\t 2",
            "-0007\tshort",
            "\t" * 7,
            '5\t"\n\n""\n"\t6',
            '""\t""\t""',
            "\t" * 6,
            "٣\tx",
        )
        rows = []
        for name in FILE_NAMES:
            posts = [
                *(self.post() for _ in range(25)),
                *self.random.sample(existing_posts, 10),
            ]
            records = [
                *map(self.record, posts),
                *self.random.sample(malformed_records, 8),
            ]
            self.random.shuffle(records)
            content = "\n".join(
                [
                    "\t".join(HEADER_TO_COLUMN),
                    *([] if name.startswith("header") else records),
                ]
            )
            rows += [
                {"file_name": name, "line_text": line} for line in content.split("\n")
            ]
        rows = [{"line_id": 3 * i - 40, **row} for i, row in enumerate(rows)]
        return self.random.sample(rows, len(rows))

    def feed(self, n: int) -> list[dict]:
        messages = []
        for feed_id in self.random.sample(range(-5, 2 * n), n):
            created_at = datetime(2021, 3, 13, 23) + timedelta(
                minutes=self.random.randrange(300)
            )
            delay = timedelta(
                seconds=self.random.choice((-60, 5, 3600, 3600.000001, 864_000))
            )
            timestamps = {
                "received_at": created_at + delay,
                "created_at": self.maybe(created_at),
            }
            messages.append({"feed_id": feed_id, **timestamps, **self.post()})
        return messages + self.random.choices(messages, k=n // 4)

    def samples(self) -> list[dict]:
        langs = [*ALPHABETS] * 8
        rows = [
            (lang, " ".join(self.word(lang) for _ in range(10)).title())
            for lang in langs
        ]
        rows += [
            (None, "orphan text"),
            ("en", None),
            ("xx", "123 !"),
            ("EN", "one sample only"),
            rows[0],
        ]
        return [
            {"sample_id": 99 - 2 * i, "lang": lang, "sample_text": text}
            for i, (lang, text) in enumerate(rows)
        ]


def write_corpus(folder: Path) -> None:
    """Write all input tables. The data is skewed: one text accounts for a third of the posts."""
    generator = _CorpusGenerator()
    train = generator.posts(500)
    test = generator.posts(150)
    test[5]["image_ids"] = test[6]["image_ids"] = "eclipse_img_1"
    stop_words = [("the", "en")] * 2 + [
        ("the", "de"),
        ("of", "en"),
        ("In ", "de"),
        ("...", "fr"),
        ("men", "da"),
    ]
    nouns = "shark street city goose glass glasses fireman firemen wolf ax axe axis storm man s leaf leave".split()
    exceptions = [("geese", "goose")] * 2 + [
        ("axes", "axis"),
        ("axes", "axe"),
        ("streets", "road"),
        ("rain", "rain"),
    ]
    tables = {
        "train_posts": train,
        "test_posts": test,
        "post_lines": generator.lines(train),
        "post_feed": generator.feed(160),
        "language_samples": generator.samples(),
        "stop_words": [{"word": word, "lang": lang} for word, lang in stop_words],
        "term_stop_words": [
            {"word": word}
            for word in ("the", "in", "null", "Storm", generator.shared[0])
        ],
        "noun_lemmas": [{"lemma": lemma} for lemma in nouns],
        "noun_exceptions": [
            {"form": form, "lemma": lemma} for form, lemma in exceptions
        ],
    }
    words = sorted(
        {word for post in train + test for word in (post["post_text"] or "").split()}
    )
    tables["glossary"] = [
        {
            "word": word,
            "lang": lang,
            "sense_no": 1,
            "main_word": generator.random.choice(generator.fake + generator.real),
        }
        for word in words[::2]
        for lang in ("de", "ru", "ja", "EN")
    ]
    for name, records in tables.items():
        write_table(folder, name, records)
