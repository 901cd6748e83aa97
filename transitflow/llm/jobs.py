"""Jobs that apply the text operators to a folder of tables.

Each takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as ``<name>.parquet``, and returns one row for
each document (or query) with compact digests of what the operator made.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.codes import encode_vectors, fit_codebooks
from transitflow.llm.cross_entropy import score_documents
from transitflow.llm.decontamination import find_in_documents
from transitflow.llm.joins import join_facts
from transitflow.llm.lines import remove_shared_lines
from transitflow.llm.pieces import decode_pieces, encode_pieces
from transitflow.llm.quality import fit_quality, score_quality
from transitflow.llm.samples import fold
from transitflow.llm.simhash import near_duplicates
from transitflow.llm.substrings import remove_repeated
from transitflow.llm.topk import top_k
from transitflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from transitflow.llm.warc import page_of, page_records, read_archives, write_archives
from transitflow.session import ensure_checkpoint_dir, new_run_dir
from transitflow.sources.tables import read_table


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out fifth."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(documents, labels.where(fold("doc_id") != 0).select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels outside the held-out fifth; they also give the share of toxic documents."""
    known = labels.where((fold("doc_id") != 0) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(documents, known.where("toxic = 1"), known, prior)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def run_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = find_in_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, hit: n + hit["last"] - hit["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def run_page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, and return what the records read back say."""
    archives = write_archives(page_records(read_table(spark, root, "pages")), new_run_dir(spark, "page-archive"))
    records = read_archives(archives, payloads=False)
    damaged = F.raise_error(F.concat_ws(": ", "archive", "record_id", "problem"))
    return records.select(
        F.when(F.col("problem").isNull(), page_of("record_id")).otherwise(damaged.cast("bigint")).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    ensure_checkpoint_dir(spark)
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", F.to_json(F.struct("label")).alias("label"))
    books = fit_codebooks(vectors)
    coded = encode_vectors(vectors, books).checkpoint()
    totals = coded.groupBy("label").agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("bigint").alias("label_error"), F.count(F.lit(1)).alias("n")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    return join_facts(coded, totals, "label", "n", F.xxhash64("vec_id", "code")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and its component of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, what is left once passages that occur more than once are removed."""
    return remove_repeated(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate lines that many sites share."""
    return remove_shared_lines(read_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), piece_model())
    decoded = decode_pieces(encoded.select("doc_id", "piece_ids"), piece_model())
    return decoded.select(
        "doc_id", (F.octet_length("piece_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_loss_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like those labelled as good, by two language models."""
    good = read_table(spark, root, "labels").where("quality = 1")
    return score_documents(read_table(spark, root, "documents"), good)
