"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    *(
        "kept",
        "spans",
        "start",
        "end",
        "size",
        "before",
        "row",
        "_row",
        "rest",
        "count",
        "key",
    ),
    *(
        "node",
        "fingerprint",
        "component_id",
        "findings",
        "blob",
        "n_words",
        "draw",
        "log_weight",
    ),
    *(
        "position",
        "starts",
        "file",
        "split",
        "part",
        "_salt",
        "_slice",
        "characters",
        "a.b c",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "ño", "dür", "pa", "is", "or")


def generate_text(seed, num_words):
    """Generate sentences and lines of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [32, 3, 4, 1], k=num_words)
    words = ("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in separators)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def make_edge_case_documents():
    """Return ``SCHEMA`` rows with duplicates, near-duplicates, shared passages and edge cases."""
    passage = generate_text("passage", 70)
    article = generate_text("article", 900)
    texts = [
        *(generate_text(seed, 20 + 17 * seed) for seed in range(14)),
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 25)}"
            for seed in range(20, 24)
        ),
        *[article] * 3,
        article.replace(" ", "  ", 3).upper(),
        f"{article} ka",
        f"{generate_text(30, 60)}\n{generate_text(31, 9)}\n{generate_text(30, 60)}",
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "Two words",
            "a" * 700,
            "ab " * 300,
        ),
        "nul\x00 no break em \u0085 next line  \n\n it's 😀 é ́ ΟΔΟΣ İ  ",
        "日本語の文。もう一つ！ " * 40,
        "BUY!! *** NOW!! ### | | $$$ <b> " * 30,
        "ends with <|endoftext|> inside <|startoftext|>",
        generate_text("long", 30_000),
    ]
    sources = ("web", "web", "books", None, "Zines", "é", "😀", "￮")
    rows = [
        (7 * n - 20, text, sources[n % len(sources)]) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *[rows[3]] * 2,
        (rows[4][0], "a rival text for the same id", "web"),
        (rows[5][0], None, None),
        (None, generate_text("no id", 80), "web"),
        (None, None, None),
        (2**63 - 1, generate_text("last", 55), "books"),
        (-(2**63), generate_text("first", 55), "books"),
    ]


def get_keyed_documents(rows):
    """Return one document per non-null id, in id order, matching operators that require a key."""
    rows_by_id = {}
    for row in sorted(
        rows, key=lambda row: (row[1] is not None, (row[1] or "").encode())
    ):
        if row[0] is not None:
            rows_by_id[row[0]] = row
    return dict(sorted(rows_by_id.items()))


def texts_by_id(rows):
    """Map each id from ``get_keyed_documents`` to its text, treating null as an empty string."""
    return {doc_id: row[1] or "" for doc_id, row in get_keyed_documents(rows).items()}


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from the rows, with extra columns likely to cause name collisions."""
    extra_columns = {name: create_map(lit("was"), lit(name)) for name in CLASHING_NAMES}
    return (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(num_partitions)
        .withColumns(extra_columns)
    )


def make_document_rows(texts):
    """Build ``SCHEMA`` rows from texts, with sequential ids starting at 0."""
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def load_document_rows(tables):
    """Return a data folder's documents table as ``SCHEMA`` rows."""
    return [(row["doc_id"], row["text"], row["source"]) for row in tables["documents"]]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
