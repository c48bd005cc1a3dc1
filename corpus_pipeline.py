"""From raw documents to packed training sequences, in five stages.

Each stage is ``(spark, docs, folder) -> DataFrame``; its result is written as Parquet and read
back as the documents of the next.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved, table
from marketflow.llm.language import UNKNOWN, identify_languages, train_languages
from marketflow.llm.mixing import plan_mixture
from marketflow.llm.packing import pack_texts
from marketflow.llm.quality import score_quality, train_quality
from marketflow.llm.simhash import add_fingerprints, near_duplicates

#: A text in which no language reaches this share is a jumble of languages.
MAIN_LANGUAGE = 0.4


def _where(docs: DataFrame, judge: Callable[[DataFrame, str, list[str]], DataFrame], good: Column) -> DataFrame:
    """The documents that ``judge`` finds good, whatever their columns are called."""
    plain = docs.toDF(*[f"column{i}" for i in range(len(docs.columns))])
    text = plain.columns[docs.columns.index("text")]
    return judge(plain, text, plain.columns).where(good).select(*plain.columns).toDF(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the nearest labelled ones vote to be of good quality."""
    model = train_quality(docs, table(spark, folder, "labels"), "doc_id", "text", "quality")
    return _where(docs, lambda rows, text, keep: score_quality(rows, model, text, keep), F.col("predicted") == 1)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a main language; those without letters or with a jumble of languages go.

    Without any labelled document no language is known, and all documents with letters stay.
    """
    model = train_languages(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    good = (F.col("lang_pred") != UNKNOWN) & (F.get("proportions", F.lit(0)) >= MAIN_LANGUAGE)
    return _where(docs, lambda rows, text, keep: identify_languages(rows, model, text, keep), good)


def _row(docs: DataFrame) -> Column:
    """Tells documents apart that repeat an id with different texts; those without an id come last."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows that repeat an id, or have none, are judged by their texts like all others.
    """
    rows = docs.select(_row(docs).alias("row"), docs["text"]).select("row.*", F.col("text").alias("body"))
    prints = saved(add_fingerprints(rows, "body", ["unnamed", "id", "text"]), "fingerprints")
    prints = prints.select(F.struct("unnamed", "id", "text").alias("row"), "bits")
    first = near_duplicates(prints, "row").where("row = component_id").select("row")
    whole = docs.select(_row(docs).alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return whole.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's target asks, in training order.

    A document that the mixture takes by half or more in a pass is taken whole, and left out of the
    pass otherwise.  Documents without words have nothing to add and go.
    """
    rows = docs.select(_row(docs).alias("row"), "source", "text")
    plan = plan_mixture(rows, "row", "source", "text").where("taken > 0").dropDuplicates(["row"])
    places = plan.select(
        "row", F.explode(F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))).alias("position"),
    )
    return docs.join(places, _row(docs) == places["row"]).orderBy(places["position"], places["row"]).select(*[docs[c] for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences; near copies of a text never share one."""
    return pack_texts(docs, "doc_id", "source", "text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packing plan."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
