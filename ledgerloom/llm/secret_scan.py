"""Secrets in texts: long opaque strings, sorted out by a random forest.

Any run of 16 or more key-like characters is a candidate, also if a word has
several, as ``NAME=key``, a link with a token or JSON without blanks. A forest trained on
labelled findings removes the false ones (digests, paths, card numbers, long
words) by length, character changes, share covered by dictionary words, place in
a path, and neighbouring words. Everything runs as column expressions and MLlib
transformers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import bind, words_of
from ledgerloom.session import work_folder

#: A key-like run of characters.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
#: Part of a word between signs that set names, values and parameters apart, with all of a run in it.
PART = r"""[^?&=;,"'`(){}<>\[\]]{16,}={0,2}"""
MAX_LABELLED = 20_000
DICTIONARY_WORDS = 200
NUMBERS = ("length", "changes", "digits", "upper", "dictionary", "slashes", "in_path")


def candidates(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per candidate: the ``keep`` columns, ``word`` (its place), ``run`` (its
    place among the word's candidates), ``runs`` (their number), ``secret``, the part of
    the word it is ``written`` in, and the words around it. Null and empty texts have none."""
    def runs_of(word: Column) -> Column:
        return F.flatten(F.transform(F.regexp_extract_all(word, F.lit(PART), F.lit(0)), lambda part: F.transform(
            F.regexp_extract_all(part, F.lit(CANDIDATE), F.lit(0)),
            lambda run: F.struct(part.alias("written"), run.alias("secret")))))

    def around(words: Column) -> Column:
        found = F.transform(words, lambda word, i: F.when(
            (F.length(word) >= 16) & word.rlike(CANDIDATE),
            F.struct(i.alias("word"), runs_of(word).alias("found"), F.array(*[
                F.concat(F.lit(f"{at}:"), F.lower(F.regexp_replace(
                    F.coalesce(F.get(words, i + at), F.lit("")), "[^A-Za-z]", ""))) for at in (-2, -1, 1)
            ]).alias("neighbours"))))
        return F.filter(found, lambda one: one.isNotNull())

    return docs.select(*keep, F.explode(bind(words_of(F.col(text)), around)).alias("c")).select(
        *keep, "c.word", "c.neighbours", F.size("c.found").alias("runs"), F.posexplode("c.found").alias("run", "r")) \
        .select(*keep, "word", "run", "runs", "neighbours", "r.written", "r.secret")


def _with_numbers(found: DataFrame, dictionary: list[str]) -> DataFrame:
    secret, size = F.col("secret"), F.length("secret")

    def share(pattern: str, of: Column = secret) -> Column:
        return 1 - F.length(F.regexp_replace(of, pattern, "")) / size

    return found.withColumns({
        "length": size.cast("double"),
        "changes": F.regexp_count(secret, F.lit(
            r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / size,
        "digits": share("[0-9]"), "upper": share("[A-Z]"), "slashes": share("/"),
        "dictionary": share("|".join(dictionary) or "(?!)", F.lower(secret)),
        "in_path": F.col("written").rlike(r"://|^\.{0,2}/|/[^/]+\.[a-z]{1,5}$").cast("double")})


class SecretModel:
    """A forest and the dictionary that its coverage feature uses. Without a forest nothing is a secret."""

    def __init__(self, dictionary: list[str], forest: PipelineModel | None):
        self.dictionary, self.forest = dictionary, forest

    def score(self, found: DataFrame) -> DataFrame:
        """Add ``probability`` of being a secret to candidates."""
        if self.forest is None:
            return found.withColumn("probability", F.lit(0.0))
        scored = self.forest.transform(_with_numbers(found, self.dictionary))
        return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability"))


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED, seed: int = 7) -> SecretModel:
    """Train on findings: ``text`` with a candidate and its surroundings, and ``is_secret``.

    At most ``max_rows`` findings are used, picked by hash. The dictionary is
    the commonest words of four letters or more in those texts. If a word has
    several candidates, as ``NAME=key``, its label is that of the last. Without
    labelled findings the model finds no secrets.
    """
    folder = work_folder(labelled.sparkSession, "labelled-findings")
    labelled.where("text is not null and is_secret is not null").select("text", "is_secret") \
        .orderBy(F.xxhash64("text"), "text").limit(max_rows).write.parquet(folder)
    rows = labelled.sparkSession.read.parquet(folder)
    words = rows.select(F.explode(words_of(F.lower("text"))).alias("w")).where(F.col("w").rlike("^[a-z]{4,12}$"))
    common = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS)
    dictionary = sorted((row["w"] for row in common.collect()), key=lambda w: (-len(w), w))
    forest = Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=64),
        VectorAssembler(inputCols=[*NUMBERS, "near"], outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=8, seed=seed)])
    found = candidates(rows, "is_secret").where("run = runs - 1").withColumn("label", F.col("is_secret").cast("double"))
    return SecretModel(dictionary, None if found.isEmpty() else forest.fit(_with_numbers(found, dictionary)))


def find_secrets(docs: DataFrame, model: SecretModel, key: str = "doc_id", min_probability: float = 0.5) -> DataFrame:
    """One row per secret in the whole texts, without showing it.

    Returns ``key``, ``word`` (its place, counted in words), ``run`` (its place
    among the word's candidates), ``length``, ``secret_sha256`` and ``probability``. Repeated rows give repeated findings.
    """
    return model.score(candidates(docs, key)).where(F.col("probability") >= min_probability).select(
        key, "word", "run", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "probability")
