"""The corpus operators applied to whole tables, each with its production parameters.

Every function takes a session and the folder of the Parquet tables. Tokenizer files are
found in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.alignment import align_tokens
from tablecraft.llm.exact_dedup import mark_copies
from tablecraft.llm.language_id import identify_languages, learn_dictionaries
from tablecraft.llm.manifest import fold, leaf_digest, lower_ascii, proof_digest, prove
from tablecraft.llm.near_dedup import link_similar
from tablecraft.llm.neighbours import nearest_neighbours
from tablecraft.llm.packing import pack_pieces, token_pieces
from tablecraft.llm.piece_spans import encode_pieces
from tablecraft.llm.quality_sampling import resample
from tablecraft.llm.repeated_passages import remove_repeats
from tablecraft.llm.secrets import learn_network, scan_secrets
from tablecraft.llm.vector_search import top_products
from tablecraft.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Good documents that the quality sample is drawn to resemble.
TARGET_DOCS = 50_000


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), SEQUENCE_TOKENS)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(light, SEQUENCE_TOKENS)


def piece_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of every document's pieces and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    pieces = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return pieces.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs.select("doc_id", "text"), learn_network(docs))
    fixed = F.filter("secrets", lambda s: s["kind"] != "learned")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled good and not toxic.

    The sample is as large a share of all documents as such documents are of the labelled.
    The target model learns from at most ``TARGET_DOCS`` of them, chosen by a hash of their
    ids, so these ids can always be sent to the documents and no text is moved.
    """
    labels = (read_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    target = labels.where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")
    return resample(docs, share, "good")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = (read_table(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & finite)
               .select("vec_id", whole.alias("vector")))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by language, tried on rows of which a third were changed.

    The change lower-cases A-Z in the text; a row that it really alters must not verify.
    """
    docs = read_table(spark, data_dir, "documents")
    row = lambda text: leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = lower_ascii(F.col("text"))
    differs = F.coalesce(changed & (lowered != F.col("text")), F.lit(False))
    leaves = docs.select("doc_id", "lang", row(F.col("text")).alias("leaf"), F.when(differs, row(lowered)).alias("given"))
    proofs = prove(leaves)
    folded = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                           fold(F.coalesce("given", "leaf"), F.col("steps")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors found nearest to every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def token_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual their pairs are."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
                        tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
