"""Matching accounts of two systems by name, with weights learned from the accounts already linked."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.session import checkpoint_root

SIGNS = ["of_account", "of_crm", "equal_names", "equal_last"]


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def _weighted_words(names: DataFrame) -> DataFrame:
    """Each name's distinct words, rarest first, as ``words`` of (weight, in_crm, word).

    ``names`` has (side, key, name). The weight falls with the number of names that hold the word.
    """
    total = names.agg(F.count("*")).scalar()
    words = names.select("side", "key", F.explode(F.array_distinct(F.split(_plain("name"), r"[^\p{L}\p{N}]+"))).alias("word")).filter("word <> ''")
    known = words.groupBy("word").agg(F.count("*").alias("_n"), F.max(F.col("side") == "crm").alias("in_crm"))
    weighted = words.join(known, "word").withColumn("weight", F.log1p(total / F.col("_n")))
    return weighted.groupBy("side", "key").agg(F.sort_array(F.collect_list(F.struct("weight", "in_crm", "word")), asc=False).alias("words"))


def _weight(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def candidate_pairs(accounts: DataFrame, crm: DataFrame, rarest: int = 2) -> DataFrame:
    """Accounts beside the CRM accounts that share one of their ``rarest`` words, with the ``SIGNS`` of a match.

    Looking up only an account's rarest words keeps common ones, such as a department's name, from
    pairing everything with everything.
    """
    accounts, crm = accounts.filter(_plain("name") != ""), crm.filter(_plain("name") != "")
    names = accounts.select(F.lit("app").alias("side"), F.col("account_id").cast("string").alias("key"), "name").unionByName(
        crm.select(F.lit("crm").alias("side"), F.col("crm_account_id").alias("key"), "name")
    )
    words = _weighted_words(names)
    own = accounts.select("account_id", "crm_account_id", _plain("name").alias("name")).join(
        words.filter("side = 'app'").select(F.col("key").cast("bigint").alias("account_id"), "words"), "account_id"
    )
    other = crm.select(F.col("crm_account_id").alias("candidate"), _plain("name").alias("crm_name")).join(
        words.filter("side = 'crm'").select(F.col("key").alias("candidate"), F.col("words").alias("crm_words")), "candidate"
    )
    looked_up = F.explode(F.slice(F.filter("words", lambda w: w["in_crm"]), 1, rarest)["word"]).alias("word")
    pairs = own.select("*", looked_up).join(other.select("*", F.explode("crm_words.word").alias("word")), "word").dropDuplicates(["account_id", "candidate"])
    shared = _weight(F.filter("words", lambda w: F.array_contains("crm_words.word", w["word"])))
    in_both = F.filter(F.split("name", " "), lambda w: F.array_contains("crm_words.word", w))
    return pairs.select(
        "account_id", "crm_account_id", "candidate",
        (shared / _weight(F.col("words"))).alias("of_account"),
        (shared / _weight(F.col("crm_words"))).alias("of_crm"),
        (F.col("name") == F.col("crm_name")).cast("double").alias("equal_names"),
        F.coalesce(F.element_at(F.split("crm_name", " "), -1) == F.try_element_at(in_both, F.lit(-1)), F.lit(False)).cast("double").alias("equal_last"),
    )


def account_matches(accounts: DataFrame, crm: DataFrame, folds: int = 5, least: float = 0.1) -> DataFrame:
    """The CRM account that each application account most likely belongs to, judged by name.

    A logistic regression learns from the accounts with a CRM id which ``SIGNS`` tell their own CRM
    account from others that share a word. Accounts are dealt to ``folds``, and each fold is judged by a
    model of the others, so no account's id decides its own row. An account's chances are scaled
    to add up to 1 at most. Deleted accounts don't exist here; matches below ``least`` and accounts
    without a name get no row, nor does any account when none is linked yet.
    """
    live = F.col("is_deleted") == F.lit(False)
    accounts, crm = accounts.filter(live), crm.filter(live)
    linked = crm.select("crm_account_id", F.lit(True).alias("is_known"))
    checkpoint_root(accounts.sparkSession)
    pairs = VectorAssembler(inputCols=SIGNS, outputCol="features").transform(candidate_pairs(accounts, crm).join(linked, "crm_account_id", "left"))
    pairs = pairs.select(
        "account_id", "candidate", "features", F.coalesce("is_known", F.lit(False)).alias("is_known"),
        F.coalesce(F.col("crm_account_id") == F.col("candidate"), F.lit(False)).cast("double").alias("label"),
        F.pmod(F.xxhash64("account_id"), F.lit(folds)).alias("fold"),
    ).checkpoint()
    judged = [pairs.limit(0).select("account_id", "candidate", "is_known", F.lit(0.0).alias("chance"))]
    for fold in range(folds):
        examples = pairs.filter(F.col("is_known") & (F.col("fold") != fold))
        if not examples.isEmpty():
            model = LogisticRegression(regParam=0.001).fit(examples)
            scored = model.transform(pairs.filter(F.col("fold") == fold))
            judged.append(scored.select("account_id", "candidate", "is_known", vector_to_array("probability")[1].alias("chance")))
    best = reduce(DataFrame.unionByName, judged).groupBy("account_id", "is_known").agg(
        F.max_by("candidate", F.struct("chance", "candidate")).alias("crm_account_id"),
        (F.max("chance") / F.greatest(F.sum("chance"), F.lit(1.0))).alias("match_probability"),
    )
    return best.filter(F.col("match_probability") >= least)
