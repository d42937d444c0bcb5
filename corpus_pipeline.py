"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it left and the folder of the tables.
Every stage's result is written to the shared folder and read back, so a lost executor
costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import release_shared
from tablecraft.llm.exact_dedup import mark_copies
from tablecraft.llm.language_id import identify_languages, learn_dictionaries
from tablecraft.llm.near_dedup import link_similar
from tablecraft.llm.packing import pack_pieces, plain_ids, token_pieces
from tablecraft.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from tablecraft.llm.secrets import learn_network, scan_secrets
from tablecraft.session import stored
from tablecraft.sources.tables import read_table


def wrapped(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, where their names can't clash with results."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def unwrapped(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with the text taken from the column ``text``."""
    return found.select(*(F.col(text).alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or between languages."""
    found = identify_languages(wrapped(docs), learn_dictionaries(docs))
    return unwrapped(found.where("accepted"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return mark_copies(rows, carry=["_row"]).where("kept").select("_row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and all without shingles."""
    groups = link_similar(docs.select("doc_id", "text"))
    keep = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_keep")).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_keep")), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark and keep the documents."""
    found = unwrapped(scan_secrets(wrapped(docs), learn_network(docs)), docs, text="redacted")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining document's token ids and their place in training sequences.

    ``ids`` holds packed little-endian unsigned 32-bit integers. A sequence is the ids of its
    pieces in order of offset.
    """
    pieces = token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, compress=True)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "corpus/pieces")
    places = pack_pieces(pieces.select("_row", "length"), SEQUENCE_TOKENS).drop("length")
    return plain_ids(pieces.join(places, "_row").drop("_row"))


STAGES = [
    ("known language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
        release_shared()
    return docs
