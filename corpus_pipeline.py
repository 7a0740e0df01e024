"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the previous stage's output and the data directory, which contains the benchmark
and labels tables. Columns outside the ``documents`` schema are ignored, and empty input produces
empty output.

    python corpus_pipeline.py --data tables/ --output mix/
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from arqueo.llm.decontamination import drop_contaminated
from arqueo.llm.language_id import filter_by_language_score
from arqueo.llm.line_dedup import drop_repeated_lines
from arqueo.llm.mixing import resample_documents
from arqueo.llm.queries import TRAINING_MIX, train_content_model, train_language_model
from arqueo.llm.simhash import drop_near_duplicates
from arqueo.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from arqueo.session import get_session
from arqueo.sources.scratch import stage_result


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or score low in every trained language. Fill in null ``lang`` values."""
    return filter_by_language_score(
        _select_document_columns(docs),
        train_language_model(_select_document_columns(docs)),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows sharing an id are not deduplicated against each other.
    """
    return drop_repeated_lines(_select_document_columns(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and blank texts form a single cluster."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, radius=2
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(
        _select_document_columns(docs), BENCHMARK.read(spark, sf_dir)
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the training mix, numbering copies in ``copy``. Null and blank texts are dropped."""
    return resample_documents(
        _select_document_columns(docs),
        train_content_model(_select_document_columns(docs), LABELS.read(spark, sf_dir)),
        TRAINING_MIX,
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under ``spark.checkpoint.dir``.

    A stage's working tables and shuffle files are removed before the next one starts.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENTS.schema.names)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "--data", required=True, help="folder with documents, benchmark and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
