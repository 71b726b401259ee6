"""Exact duplicate removal that no popular text can overload.

Texts are grouped in three steps: within each task, then per digest and salt, then the salts'
winners per digest. Every step compares the full text, so two texts that share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the group's size, and the digest.

    A null text equals the empty text. The row with the greatest id stays; a null id is less than
    any other. Rows that repeat both id and text are all marked ``kept`` (see ``drop_duplicates``).
    An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", digest(F.col("body")))
    # The partial aggregation before each exchange merges copies within a task.
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    # Partitioned by digest already, so counting the texts of a digest moves no data.
    groups = staged(
        winners.groupBy("digest").agg(
            F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        ),
        "exact-groups",
    )
    found = rows.drop("body").join(groups.where("texts = 1").drop("texts"), "digest")
    clashes = groups.where("texts > 1").select("digest")
    if not clashes.isEmpty():
        found = found.unionByName(
            rows.join(clashes, "digest").join(winners, ["digest", "body"]).select(*found.columns)
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row left per text, columns unchanged.

    Of equal texts the row with the greatest id stays; of rows equal in id and text, any one."""
    marks = exact_duplicates(docs, id_col, text_col).where("kept")
    stay = staged(
        marks.groupBy(F.col("doc_id").alias("_id"), F.col("text_digest").alias("_digest")).agg(F.count("*").alias("_n")),
        "exact-kept",
    )
    body = F.coalesce(docs[text_col], F.lit(""))

    def matching(condition: str) -> tuple[DataFrame, DataFrame]:
        some = stay.where(condition)
        return docs.join(some, docs[id_col].eqNullSafe(some["_id"]) & (sha256(body) == some["_digest"])), some

    columns = [docs[c] for c in docs.columns]
    once = matching("_n = 1")[0].select(*columns)
    if stay.where("_n > 1").isEmpty():
        return once
    again, some = matching("_n > 1")
    again = again.select(F.struct(*columns).alias("row"), some["_id"], some["_digest"]).dropDuplicates(["_id", "_digest"])
    return once.unionByName(again.select("row.*"))
