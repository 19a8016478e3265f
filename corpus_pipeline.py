"""Turn raw documents into packed training sequences, stage by stage.

    python corpus_pipeline.py TABLES_FOLDER

Each stage takes the documents that the one before it kept, applies its
decision and hands on documents with the same columns; the last one returns
the packed pieces.  A stage's own tables go as soon as the next stage starts
from its stored result.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lexis.llm import mixing, near_dedup, packing, privacy, quality
from lexis.llm.common import Scratch, noted, release
from lexis.sources.tables import table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that each stage wrote on its way to its latest result.
OPENED: dict[str, list[Scratch]] = {}


def after(earlier: str | None) -> Callable[[Stage], Stage]:
    """A stage that deletes the tables of the one before it, unless its input still reads them."""
    def named(work: Stage) -> Stage:
        @wraps(work)
        def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            release(OPENED.get(earlier, []), docs)
            with noted() as opened:
                result = work(spark, docs, sf_dir)
            OPENED[work.__name__] = opened
            return result
        return stage
    return named


@after(None)
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


@after("drop_poor")
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.first_of_each_group(docs)


@after("drop_near_duplicates")
def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put labels in place of personal data and of words that give it away."""
    return privacy.without_personal_data(docs)


@after("remove_personal_data")
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


@after("mix_sources")
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token sequences of one length."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    scratch, docs, before = Scratch(spark, "pipeline"), table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            scratch.drop(before)
        before = name.replace(" ", "-")
    release(OPENED.pop("pack", []), docs)
    return docs


if __name__ == "__main__":
    from lexis.session import build_session

    run(build_session(), sys.argv[1]).groupBy().count().show()
