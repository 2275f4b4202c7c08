"""Jobs over a folder of tables, one for each operator, with the settings meant for production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm import (cosine_links, exact_copies, mixing, neighbours, packing, repeats, sharding,
                           simhash, tokens, toxicity, vector_codes)
from tripgraph.llm.groups import with_group_totals
from tripgraph.session import checkpoint_root, materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
PADDING = 50256  # the first id that the vocabulary leaves free
PASSAGE = 250  # bytes of 50 words that have four letters and a space on average


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Texts are long: Spark's 10,000 rows in an Arrow batch would take much memory on either side.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents")


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes they decode to."""
    return tokens.encode_texts(documents(spark, data_dir), vocabulary(),
                               ["n_tokens", "ids_sha256", "decoded_sha256"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    return repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in rows of 2,048 ids for training."""
    return packing.pack_tokens(documents(spark, data_dir), vocabulary(), padding=PADDING)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    rows = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(rows, rows.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    sized = materialize(documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    taken = mixing.copies_to_take(sized, mixing.source_targets(sized))
    return taken.select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return cosine_links.link_embeddings(_table(spark, data_dir, "embeddings"))


def _chain(docs: DataFrame, spark: SparkSession, data_dir: str) -> toxicity.Chain:
    return toxicity.fit_chain(*toxicity.sample_labelled(docs, _table(spark, data_dir, "labels")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and verdict of every document, by classifiers trained on the labels."""
    docs = documents(spark, data_dir)
    return toxicity.score_documents(docs, _chain(docs, spark, data_dir), keep=["doc_id"])


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.group_near_copies(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str, maps: str | None = None) -> DataFrame:
    """Eight shards of near-equal bytes.

    The slot maps stay in the folder ``maps``, by default one for each ``data_dir`` below the checkpoint folder, and
    the next run edits the newest one.
    """
    own = f"{checkpoint_root(spark)}/slot-maps/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    placed = sharding.shard_by_bytes(documents(spark, data_dir), maps=maps or own)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, of which the one with the largest id stays."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies.group_copies(docs, keep=["doc_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings and how far they are from the originals, also by label."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(rows)
    coded = vector_codes.encode_vectors(rows, books).select(
        "vec_id", "code", "error", "label", books.digests("embedding").alias("codebooks_sha256"))
    return with_group_totals(coded, F.col("label"), F.col("vec_id"), label_error=(F.sum("error"), F.sum)).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifiers don't find toxic."""
    return toxicity.drop_toxic(docs, _chain(docs, spark, data_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of about 50 words or more that occur more than once; all documents stay."""
    left = repeats.remove_repeats(docs, PASSAGE).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to."""
    return tokens.encode_texts(docs, vocabulary(), ["ids", "n_tokens", "decoded_sha256"], keep=["doc_id", "source"])
