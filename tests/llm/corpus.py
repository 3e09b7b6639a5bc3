"""Small synthetic corpora of random-syllable text and deliberately malformed samples."""

import os
import random

from twoarm.frames import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ra", "ti", "so", "ve"],
    "bb": ["sch", "ung", "ein", "ber", "ä", "tz", "pf", "ach"],
    "cc": ["да", "ни", "ко", "ры", "жу", "ще", "бл", "эв"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12 345",
    "\n\nsame line\nsame line\nsame line \n",
    "no\u00a0break\u2003em\x1cfile\x00nul",
    "İSTANBUL ΟΔΟΣ e\u0301 🍂 日本語。",
    "it's A.B,c... <|endoftext|> <|ENDOFTEXT|> #1 $5 & 10%",
]


def generate_text(seed, num_words, lang="aa"):
    """Generate sentences of synthetic words, with about 40 words per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word
            + (".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).rstrip(" .\n") + "."


def apply_random_edits(text, seed, num_edits):
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            ([new_word], [new_word, words[index]], [])
        )
    return " ".join(words)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs from 0 and a single language and source."""
    return create_local_df(
        spark, [(id_, text, "aa", "web") for id_, text in enumerate(texts)], SCHEMA
    )


def edge_case_rows():
    """Return rows covering edge-case and very long texts, duplicates, and a null in each column."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        *(generate_text(seed, 60) for seed in range(2, 12)),
    ]
    rows = [(id_, text, "aa", f"source {id_ % 3}") for id_, text in enumerate(texts)]
    null_rows = [
        (None, generate_text(20, 60), "aa", "source 0"),
        (50, generate_text(21, 60), None, None),
    ]
    return [*rows, *null_rows, rows[-1], rows[-1]]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """score size draw row kept digest node label place part count target weight length
        offset source_key copies host path rule keys side vector in_target prediction"""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names.split(), "a.b"])
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(create_local_df(spark, edge_case_rows(), SCHEMA))


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
