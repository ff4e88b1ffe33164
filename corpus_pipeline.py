"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py CORPUS OUTPUT [--work FOLDER]

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import exact_dedup, jaccard, language, mixing, packing
from playmart.llm.frames import freeing_shuffles, materialize_step
from playmart.llm.queries import is_held_out, read_table, standard_mix
from playmart.llm.shingles import SimilarityConfig
from playmart.operators.sizing import input_bytes
from playmart.session import build_session
from playmart.sources.storage import Folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language has a probability below 0.5."""
    return language.keep_identified(
        docs,
        language.train_language_model(docs.filter(~is_held_out())),
        least_score=0.5,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return jaccard.drop_similar(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each document to match the target source weights. Duplicates keep the original id."""
    return mixing.apply_mix(docs, standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each chunk with its position, checksum and ids."""
    return packing.unpack_sequences(packing.pack_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


def run_resumably(spark: SparkSession, corpus: str, work: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output under `work` so that a rerun skips completed stages.

    A checkpoint is reused only if the input file names and total size match. Use a new directory after changing
    a stage.
    """
    work_dir = Folder(spark, work)
    docs = read_table(spark, corpus)
    for name, stage in STAGES:
        input_fingerprint = hashlib.sha256(
            repr((sorted(docs.inputFiles()), input_bytes(docs))).encode()
        ).hexdigest()
        success_marker = f"{name}/{input_fingerprint}.done"
        if not work_dir.exists(success_marker):
            with scratch_scope(), freeing_shuffles(spark):
                work_dir.publish(
                    success_marker, work_dir.write(name, stage(spark, docs, corpus)).uri
                )
        docs = spark.read.parquet(work_dir.read_text(success_marker))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    parser.add_argument(
        "--work",
        help="keep each stage's result in this folder, and go on from those that it holds",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    packed_df = (
        run_resumably(spark, args.corpus, args.work)
        if args.work
        else run(spark, args.corpus)
    )
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
