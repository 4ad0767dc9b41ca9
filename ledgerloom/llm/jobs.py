"""The operators of this package over a folder of tables, with their production parameters.

Each job takes ``(spark, source_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, toxicity
from ledgerloom.llm.decontamination import benchmark_hits
from ledgerloom.llm.line_dedup import removals
from ledgerloom.llm.fingerprints import edited_fingerprints
from ledgerloom.llm.mixing import mixture
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.repeated_passages import repeated_passages
from ledgerloom.llm.token_counts import default_pieces, token_counts
from ledgerloom.llm.token_files import default_tokenizer, read_tokens, write_tokens
from ledgerloom.llm.warc import read_archive, record_table, write_archive
from ledgerloom.session import storage_root

#: The id that ends a document in token files.
END_OF_TEXT = 2
#: Documents that score this or more count as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    hits = benchmark_hits(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def repeated_line_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with lines that repeat an earlier one, with those lines and the document that keeps each."""
    return removals(_table(spark, source_dir, "documents")).select("doc_id", F.size("removed").alias("n_removed"), "removed")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of each document, and how alike it is to those of an edited text and of the next document."""
    return edited_fingerprints(_table(spark, source_dir, "documents"))


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages in a new folder under the storage root, and lists the records as read back."""
    folder = f"{storage_root(spark)}/page-archive-{uuid.uuid4().hex}"
    write_archive(_table(spark, source_dir, "pages"), folder)
    return record_table(read_archive(spark, folder))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weights the sources."""
    return mixture(_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "shards")


def repeated_passage_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with passages that an earlier document has, and where those stand."""
    return repeated_passages(_table(spark, source_dir, "documents")).select("doc_id", F.size("removed").alias("n_removed"), "removed")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The length of each document in word pieces of a byte-level vocabulary."""
    return token_counts(_table(spark, source_dir, "documents"), default_pieces())


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the token ids of all documents to a new folder under the storage root, and lists what is read back: place, length and checksum."""
    folder = f"{storage_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_tokens(_table(spark, source_dir, "documents"), folder, default_tokenizer(), END_OF_TEXT)
    found = read_tokens(spark, folder)
    return found.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _fold(n: int) -> F.Column:
    """A document's fold of ``n``, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document by a model of three quarters of them; the others are held out."""
    docs = _table(spark, source_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.Model:
    """The toxicity model of two thirds of the labelled documents, sampled by id before their texts are fetched."""
    labels = _table(spark, source_dir, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    most = toxicity.Training().documents
    sample = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    # Two rows for each document that the training takes at most.
    return toxicity.train(_table(spark, source_dir, "documents").select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic each document is, by a model of two thirds of the labels; the other documents are held out."""
    found = toxicity.score(_table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
