"""Helpers for small test corpora. All texts, including the low-quality ones, are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "bucket count fingerprint found held_out identity ids item kept n_tokens n_words node part "
    "root row salt score seed shard size start statistics target ticket word words"
).split()
# Plan queries as if every table exceeded Spark's automatic broadcast threshold.
NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "po"),
    "bb": ("sch", "ung", "ber", "eit", "zü", "pf", "ach"),
    "cc": ("жа", "ров", "ни", "ст", "ол", "ды", "век"),
}


def generate_text(seed, n_words=120, lang="aa"):
    """Generate text from synthetic words, with three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  WORDS",
    "12 345 -- 6.7 !",
    "\n\nÉTÉ été İstanbul ΣΟΦΟΣ e\u0301 \u0301a no\u00a0 break\u3000 wide \u2028 x\x00y\x1c z 😀 ",
    "東京は日本の首都です。",
    "it's we'LL  <|endoftext|>\n <|startoftext|> <|EndOfText|></w> ''s",
    "same line.\nsame line.\r\nsame line.\n \n \n",
    "a " * 3000,
    "ab" * 20_000,
    generate_text("long", 40_000),
)


def make_edge_case_rows(first_id=1000):
    """Return the edge-case texts, a duplicate row, one ID with two texts, and null-ID rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_row = (first_id + 100, generate_text("twice"))
    shared_id = first_id + 101
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("one")),
        (shared_id, generate_text("other")),
    ]
    return [
        *rows,
        (None, generate_text("nameless")),
        (None, None),
        (-5, generate_text("negative")),
    ]


def make_arrow_table(rows, schema=DOCUMENTS):
    """Build an Arrow table from tuples, padding with nulls and adding name-collision columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in COLLIDING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def make_dataframe(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(2)


def write_corpus(data_dir, documents=(), labels=(), benchmark=()):
    """Write the three corpus tables as Parquet, splitting the documents into two part files."""
    documents_dir = Path(data_dir, "documents.parquet")
    documents_dir.mkdir(parents=True)
    for part in range(2):
        pq.write_table(
            make_arrow_table(documents[part::2]), documents_dir / f"part-{part}.parquet"
        )
    pq.write_table(make_arrow_table(labels, LABELS), Path(data_dir, "labels.parquet"))
    pq.write_table(
        make_arrow_table(benchmark, BENCHMARK), Path(data_dir, "benchmark.parquet")
    )
    return str(data_dir)


def read_stored_table(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_stored_texts(data_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_stored_table(data_dir).to_pylist()
    ]


def query_documents(table, query):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(query).to_arrow_table()


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def sort_rows(rows):
    """Return the rows of an iterable or DataFrame as tuples in a null-safe sort order."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()
