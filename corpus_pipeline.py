"""From raw documents to packed training sequences.

Each stage reads the previous stage's full output and is written to Parquet before the next starts:

    spark-submit corpus_pipeline.py --data TABLES --output OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickframe.errors import OccupiedOutputError
from tickframe.llm.corpus import read_documents, configure_text_batch_sizes
from tickframe.llm.exact_dedup import drop_exact_duplicates
from tickframe.llm.mixing import mix_sources
from tickframe.llm.near_dedup import drop_near_duplicates
from tickframe.llm.packing import pack_mixture
from tickframe.llm.plans import standard_weights
from tickframe.llm.quality import drop_low_quality
from tickframe.session import build_session
from tickframe.sources.folders import (
    exists,
    has_entries,
    join_path,
    scratch_folder,
    scratch_scope,
)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules.

    Null and empty texts are dropped, and long texts are scored in full. Duplicate rows get the same
    result. Null ids and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    configure_text_batch_sizes(spark)
    return drop_low_quality(docs)


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and long texts are compared in full. Null ids rank last, and
    duplicate rows are reduced to one. All other columns are preserved. Empty input returns an empty
    DataFrame.
    """
    configure_text_batch_sizes(spark)
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and empty texts form one cluster, and long texts are aligned in full. Rows with a null id
    are kept, and duplicate rows are reduced to one. All other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    configure_text_batch_sizes(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget. Repeated documents keep their id.

    Null and empty texts have no words and are dropped; a long text may be truncated. A null source
    counts as its own source, and null ids and duplicate rows get no special handling. All other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    configure_text_batch_sizes(spark)
    return mix_sources(docs, standard_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mixture and pack it into segments of sequences that each match its proportions.

    A null or empty text encodes to just the end token, and a long text spans multiple sequences.
    Rows with nulls and duplicate rows are all packed. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    configure_text_batch_sizes(spark)
    return pack_mixture(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``data_dir`` and return the packed segments.

    Each stage writes to its own subdirectory of ``output``, which defaults to a scratch directory.
    Existing tables are never overwritten. With ``resume``, output is reused up to the first
    incomplete stage, assuming the input documents are unchanged. A stage's intermediate tables are
    deleted once its output is written.
    """
    output = output or scratch_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage_dir = join_path(output, name)
        resume = resume and exists(spark, join_path(stage_dir, "_SUCCESS"))
        if not resume:
            if has_entries(spark, stage_dir):
                raise OccupiedOutputError(
                    f"Will not write to {stage_dir}: it is not empty."
                )
            with scratch_scope(spark, name):
                # Append mode tolerates the empty directory left behind by a failed write.
                stage(spark, docs, data_dir).write.parquet(stage_dir, mode="append")
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' tables"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on after the complete stages"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume)
