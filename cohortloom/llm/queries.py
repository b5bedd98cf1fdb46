"""Queries that run the operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url). Tokenizer files are read from ``tokenizer_dir``, which defaults
to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import piece_lattice, quality, url_rules
from cohortloom.llm.byte_bpe import TextTokenizer
from cohortloom.llm.contamination import detect_contamination
from cohortloom.llm.context_tree import code_lengths, split_corpus
from cohortloom.llm.identifiers import STRUCTURED_KINDS
from cohortloom.llm.jaccard_join import JaccardJoin, SimilarityConfig
from cohortloom.llm.personal_data import find_personal_data
from cohortloom.llm.phrase_index import PhraseIndex
from cohortloom.llm.piece_model import PieceModel
from cohortloom.llm.token_files import read_token_files, write_token_files
from cohortloom.llm.unigram import unigram_scores
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.scratch import new_scratch_folder

MIN_QUALITY = 0.3
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"

# Site-level crawl rules as (host, path prefix, verdict).
SITE_RULES = (
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
)
# URL patterns for non-prose content: ads, login and shopping pages, sessions and downloads.
URL_PATTERNS = (
    "||ads.",
    "/adserver/",
    "/wp-admin/",
    "/wp-login.php",
    "/login^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    "^replytocom=",
    ".exe|",
    ".zip|",
    "@@/docs/",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def _fold_id() -> Column:
    """Assign each document to one of five folds by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def _joined_sha256(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out fold 0's labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, quality_labels(spark, folder).filter(_fold_id() != 0))
    return quality.with_scores(docs, model).select(
        "doc_id",
        (_fold_id() == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log10 probability of each document's words, holding out fold 1 from training.

    ``score`` uses byte-level context-tree weighting; ``base_score`` uses a word unigram model.
    """
    corpus = split_corpus(read_table(spark, folder, "documents"), _fold_id() != 1)
    lengths = code_lengths(corpus, fold=True).drop("doc_id")
    return (
        unigram_scores(corpus)
        .join(lengths, "row")
        .select(
            "doc_id",
            (~F.col("training")).alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            F.col("score").alias("base_score"),
            (-math.log10(2) * F.col("bits")).alias("score"),
            "bits_per_byte",
        )
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    model = PieceModel.read(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = piece_lattice.encode(
        read_table(spark, folder, "documents"), model, verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


def packed_token_ids(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back for per-document offsets and checksums."""
    target = target or new_scratch_folder(spark, "token-files")
    tokenizer = TextTokenizer.read(
        tokenizer_file(BYTE_BPE, tokenizer_dir), end_id=END_OF_DOCUMENT
    )
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer)
    return read_token_files(spark, target, packed="<u4").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. A site ``rule`` overrides a ``pattern``; the default is allow."""
    sites = create_local_dataframe(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    patterns = create_local_dataframe(spark, zip(URL_PATTERNS), "pattern string")
    rules = url_rules.site_rules(sites).unionByName(url_rules.pattern_rules(patterns))
    is_site_rule = F.col("rank") == url_rules.SITE_RANK
    return url_rules.apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: structured identifier counts and digest, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def to_sort_key(span: Column) -> Column:
        return F.struct([span[name].alias(name) for name in ("kind", "start", "end")])

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    formatted_structured = format_spans(
        F.concat(*map(filter_by_kind, STRUCTURED_KINDS))
    )
    other_spans = F.filter("spans", lambda span: ~span["kind"].isin(*STRUCTURED_KINDS))
    formatted_other = format_spans(F.sort_array(F.transform(other_spans, to_sort_key)))
    return (
        find_personal_data(docs)
        .attach(docs)
        .select(
            "doc_id",
            *[
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in STRUCTURED_KINDS
            ],
            _joined_sha256(formatted_structured).alias("base_sha256"),
            F.array_join(F.concat(formatted_structured, formatted_other), ",").alias(
                "spans"
            ),
        )
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    index = PhraseIndex.build(read_table(spark, folder, "documents"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return detect_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        _joined_sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(docs, SimilarityConfig(words=3, threshold=0.9)).classes()
