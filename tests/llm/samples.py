"""Small test corpora. All text is synthetic."""

import random

from floorwatch.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta ve wi xo zu".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    blob_id block bucket candidates component_id count decoded digest doc_key due first held_out
    kept lang_pred n_tokens node runs score secrets seen sign spans token_ids variant
""".split()


def words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    return " ".join(words(random.Random(seed), n_words, syllables))


BENCHMARK_ITEMS = [
    generate_text(100 + item_id, 20 + 3 * item_id) for item_id in range(12)
]


def embedded(passage: str, seed: int) -> str:
    return f"{generate_text(seed, 30)} {passage} {generate_text(seed + 1000, 30)}"


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    result = text.split(" ")
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        result[position : position + n_deleted] = words(rng, n_inserted)
    return " ".join(result)


def make_document(doc_id, text, lang="xx", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts, start_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_text_documents() -> list[dict]:
    """Return documents with unique ids and null, empty, blank, tiny, periodic or very long text."""
    long_text = generate_text(901, 30_000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "x",
        "X",
        "\0 \0",
        "🙂 é 漢字",
        "ab " * 3000,
        "z" * 2000,
    ]
    return [
        *make_documents([*texts, long_text, long_text[: len(long_text) // 3]], 9000),
        make_document(-5, "x", None, None),
    ]


def make_edge_case_id_documents() -> list[dict]:
    """Return documents covering a duplicate row, an id shared by two texts, and null ids."""
    a, b, c = (generate_text(seed, 80) for seed in (902, 903, 904))
    pairs = [
        (8000, a),
        (8000, a),
        (8001, b),
        (8001, c[:90]),
        (None, b),
        (None, c),
        (None, None),
    ]
    return [make_document(*pair) for pair in pairs]


def create_documents_df(spark, docs: list[dict]):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    rows = [dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") | doc for doc in docs]
    return create_local_dataframe(spark, rows, schema).repartition(3)


def create_benchmark_df(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return create_local_dataframe(
        spark, rows, "item_id long, text string, doc_id long, words string"
    )
