"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns. Every stage accepts an empty DataFrame, null or empty texts and duplicate rows; see each
stage's docstring for how they are handled.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.text import quoted
from cohortloom.llm import piece_lattice, quality, queries
from cohortloom.llm.contamination import drop_contaminated
from cohortloom.llm.jaccard_join import drop_near_duplicates
from cohortloom.llm.personal_data import find_personal_data, redact
from cohortloom.llm.piece_model import PieceModel
from cohortloom.scratch import expiring, new_scratch_folder
from cohortloom.sources.files import HadoopFileSystem

# Written to a stage's output directory last, so it also serves as a success marker.
_LINEAGE_FILE = "_made_from.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Texts without words all get the same score, so they are either all kept or all dropped. If there
    are no labels, all rows are kept.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = quality.train(training_docs, queries.quality_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Rows with no words or no id are not clustered and are kept, as are duplicates of a retained row.
    """
    return drop_near_duplicates(docs).select(*map(quoted, docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where benchmark 13-grams cover at least 5% of the words.

    Rows with no words or no id are kept.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark).select(*map(quoted, docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers with their type and update ``n_chars``, keeping all rows."""
    return redact(docs, find_personal_data(docs), length="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` (0 for empty text) for each row."""
    model = PieceModel.read(queries.tokenizer_file(queries.PIECE_MODEL))
    return piece_lattice.encode(docs, model).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def _get_stage_inputs(sf_dir: str) -> dict[str, list[str]]:
    """Return the files each stage reads in addition to the previous stage's output."""
    return {
        "quality_classifier": [
            f"{sf_dir}/documents.parquet",
            f"{sf_dir}/labels.parquet",
        ],
        "decontamination": [f"{sf_dir}/benchmark.parquet"],
        "sentencepiece": [
            f"file:{queries.tokenizer_file(queries.PIECE_MODEL).resolve()}"
        ],
    }


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as a plain Parquet directory.

    Outputs go to ``<out_dir>/<stage>/<version>``, by default under the shared scratch directory.
    Every write increments the version, so nothing is overwritten. A rerun with the same ``out_dir``
    resumes from the first stage that did not finish or whose input has changed. Changes to stage
    code are not detected and require a new ``out_dir``.
    """
    root = str(out_dir or new_scratch_folder(spark, "corpus")).rstrip("/")
    fs = HadoopFileSystem(spark)
    inputs = _get_stage_inputs(sf_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    upstream_signatures = []
    for name, stage in STAGES:
        lineage = json.dumps(
            [*upstream_signatures, *map(fs.signature, inputs.get(name, []))]
        )
        version = max(
            map(int, filter(str.isdecimal, fs.names(f"{root}/{name}"))), default=0
        )
        folder = f"{root}/{name}/{version}"
        if _made_from(fs, folder) != lineage:
            folder = f"{root}/{name}/{version + 1}"
            with expiring(spark):
                stage(spark, docs, sf_dir).write.parquet(folder)
            fs.create(f"{folder}/{_LINEAGE_FILE}", lineage)
        docs = spark.read.parquet(folder)
        upstream_signatures = [fs.signature(fs.qualified(folder))]
    return docs


def _made_from(fs: HadoopFileSystem, folder: str) -> str | None:
    lineage_path = f"{folder}/{_LINEAGE_FILE}"
    return fs.first_line(lineage_path) if fs.exists(lineage_path) else None
