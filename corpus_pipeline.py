"""From raw documents to token ids: clean, thin out, mix and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps. ``run`` writes what a
stage returns as Parquet below the shared checkpoint folder and reads it again for the next one, so a
lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgraph.llm import queries
from tripgraph.session import materialize

STAGES = [
    ("toxicity", queries.without_toxic),
    ("near copies", queries.without_near_copies),
    ("repeated passages", queries.without_repeated_passages),
    ("source mix", queries.mixed_sources),
    ("token ids", queries.encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the corpus in ``data_dir`` after all stages."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
