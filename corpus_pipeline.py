"""From raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes the documents that the stage before it kept, and the folder of the source tables. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.line_dedup import remove_repeated_lines
from stintwise.llm.mixing import mix_sources
from stintwise.llm.ngram_join import near_duplicate_groups
from stintwise.llm.packing import WORD, pack_by_length, word_lengths
from stintwise.llm.tables import read_table, with_rest, without_rest, written
from stintwise.llm.toxicity import fit_toxicity, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. It learns from the labels that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    scored = score_toxicity(with_rest(docs), model, carry=("text", "rest"))
    return without_rest(scored.where("predicted = 0"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that match an earlier line; those left without any text go."""
    cleaned = remove_repeated_lines(with_rest(docs), carry=("rest",))
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    kept = without_rest(left, docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    An id may come with several texts; each of them stays or goes by its own group.
    """
    text_hash = F.xxhash64(docs["text"])
    groups = near_duplicate_groups(docs.select("doc_id", "text", text_hash.alias("text_hash")), carry=("text_hash",))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"), "text_hash").distinct()
    return docs.join(copies, (docs["doc_id"] == copies["copy_id"]) & (text_hash == copies["text_hash"]), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: the words taken, in whole documents."""
    # Ids may be missing or repeated, so each row gets a number, which is written to stay the same.
    rows = written(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*docs.columns).alias("doc")), "mix-documents")
    taken = mix_sources(rows.select("row_no", "doc.doc_id", "doc.source", "doc.text"), carry=("row_no",))[1]
    copies = taken.where("size > 0").select("row_no", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    repeated = rows.join(copies.where("copies > 0"), "row_no").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in batches of similar length."""
    return pack_by_length(written(word_lengths(docs), "packing-lengths"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each keeps before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
