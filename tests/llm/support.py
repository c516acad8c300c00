"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow.parquet as pq

# Texts that tend to break operators: null, empty, whitespace-only, unsegmented, repetitive or with special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!! 5,6",
    "a",
    "Two words",
    "ÉCOLE École école non breaking\x1cspaces\x85here",
    "没有空格的文字没有空格的文字",
    "emoji 🙂🙂 and a nul \x00 and a back\\slash",
    "It's  they'll we'd   \n\n  I'M <|endoftext|> ",
    "a" * 3000,
    "ab " * 40_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ra to vi"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def values_by_id(docs, column) -> list:
    return [
        value
        for _, value in sorted(
            docs.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
