"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and the folder
of input tables. Stages are run one by one, each result being written before the
next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.llm import exact, mixing, packing, quality, simhash
from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

STAGES = [
    ("quality", quality.keep_good_documents),
    ("exact_duplicates", exact.keep_one_copy),
    ("near_duplicates", simhash.keep_one_of_each),
    ("mixing", mixing.mix_corpus),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``.

    Null and empty texts are judged like any other text; those that pass the first stage
    are copies of each other, so one of them stays. Repeated rows end up as one document.
    An empty table gives no sequences. The stages' tables are read until the result is
    written; ``thermoscope.staging.release_staged`` deletes them then.
    """
    documents = read_table(spark, sf_dir, "documents")
    for _, apply in STAGES[:-1]:
        documents = stage(apply(spark, documents, sf_dir))
    return STAGES[-1][1](spark, documents, sf_dir)
