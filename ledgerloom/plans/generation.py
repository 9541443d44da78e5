"""Batch few-shot text generation: prompts, requests, model calls, reports.

* ``build_prompts``: each prompt's examples, ordered by position, as
  ``Input:``/``Output:`` blocks, then the question and an open ``Output:``.
* ``build_requests``: the JSON request body per prompt (``to_json``, so any
  text round-trips).
* ``batch_generate``: requests go through a caller-supplied model inside
  ``mapInPandas``, one model client per partition, so calls run in
  parallel across tasks.
* ``parse_responses`` / ``final_responses``: text and an ok flag per raw
  response; the final one per prompt among retries and duplicate deliveries.
* ``collate``: one report per project, entries in script-name order.

Spark may retry a task, so model calls are at-least-once; each request
carries its prompt id and responses are stored before they are parsed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_text import allow_repeated_keys, parse_json_text
from ledgerloom.operators.columns import with_columns_once
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sinks.tables import read_or_empty
from ledgerloom.sources.landing import spread_for_cpu
from ledgerloom.sources.tables import read_table

# Labels of the few-shot prompt layout.
INPUT_LABEL = "Input:\n"
OUTPUT_LABEL = "\n\nOutput:\n"
BLOCK_END = "\n\n"

RESPONSE_SCHEMA = "prompt_id bigint, status int, body string"


class TextModel(Protocol):
    """A text model client: takes a JSON request body, returns (status, body)."""

    def generate(self, request_body: str) -> tuple[int, str]:
        ...


def build_prompts(prompts: DataFrame, examples: DataFrame) -> DataFrame:
    """One prompt text per prompt row, with its number of examples.

    Examples are gathered per prompt (a prompt has a handful) and sorted by
    position, then input, then output; NULL texts count as empty.
    """
    blocks = examples.select(
        "prompt_id",
        F.struct("position", F.coalesce("input", F.lit("")).alias("input"),
                 F.coalesce("output", F.lit("")).alias("output")).alias("ex"))
    gathered = blocks.groupBy("prompt_id").agg(F.sort_array(F.collect_list("ex")).alias("exs"))

    def text_of(e):
        return F.concat(F.lit(INPUT_LABEL), e["input"], F.lit(OUTPUT_LABEL), e["output"],
                        F.lit(BLOCK_END))

    shots = F.coalesce(F.array_join(F.transform("exs", text_of), ""), F.lit(""))
    question = F.concat(F.lit(INPUT_LABEL), F.coalesce("question", F.lit("")), F.lit(OUTPUT_LABEL))
    return prompts.join(gathered, "prompt_id", "left").select(
        "prompt_id", F.concat(shots, question).alias("prompt_text"),
        F.coalesce(F.size("exs"), F.lit(0)).cast("int").alias("n_examples"))


def build_requests(prompts: DataFrame, prompt_texts: DataFrame) -> DataFrame:
    """The JSON request body per prompt, and whether its parameters are valid."""
    p = prompts.join(prompt_texts.select("prompt_id", "prompt_text"), "prompt_id")
    params = F.col("parameters")
    body = F.to_json(F.struct(
        F.col("model_id").alias("model_id"),
        F.col("prompt_text").alias("input"),
        F.struct(params["decoding_method"].alias("decoding_method"),
                 params["max_new_tokens"].alias("max_new_tokens"),
                 params["min_new_tokens"].alias("min_new_tokens"),
                 params["stop_sequences"].alias("stop_sequences"),
                 params["repetition_penalty"].alias("repetition_penalty")).alias("parameters"),
        F.col("project_id").alias("project_id")))
    valid = F.coalesce(~(params["min_new_tokens"] > params["max_new_tokens"]), F.lit(True))
    return p.select("prompt_id", body.alias("body"), valid.alias("valid_params"))


def batch_generate(requests: DataFrame, model_factory: Callable[[], TextModel],
                   max_parallel: int | None = None) -> DataFrame:
    """Send every request body to the model; ``prompt_id, status, body``.

    ``model_factory`` is called once per partition on the executors.
    ``max_parallel`` bounds the number of concurrent partitions (and so of
    concurrent model clients); without it, a small request table is spread
    over the cores so the calls still run in parallel. A call that raises gives
    status 500 and the error's text for its request.

    Each action on the result calls the model again: write it before use.
    """
    def answer(model: TextModel, body: str) -> tuple[int, str]:
        try:
            return model.generate(body)
        except Exception as error:
            return 500, f"{type(error).__name__}: {error}"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for batch in batches:
            out = [answer(model, b) for b in batch["body"]]
            yield pd.DataFrame({
                "prompt_id": batch["prompt_id"].astype("int64"),
                "status": [int(s) for s, _ in out],
                "body": [str(b) for _, b in out],
            })

    src = requests.select("prompt_id", "body")
    src = src.repartition(max_parallel, "prompt_id") if max_parallel else spread_for_cpu(src)
    return src.mapInPandas(call, RESPONSE_SCHEMA)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Text and ok flag: a 200 whose body is an object with a non-empty
    ``results`` array whose first element has a string ``generated_text``
    gives that text; other 200s give NULL; other statuses keep the body.
    The body is parsed once per row."""
    allow_repeated_keys(responses.sparkSession)
    parsed = with_columns_once(responses, {"_v": parse_json_text(F.col("body"))})
    v = F.col("_v")
    first = F.variant_get(v, "$.results[0].generated_text", "variant")
    is_text = F.coalesce(F.schema_of_variant(first) == F.lit("STRING"), F.lit(False))
    text = F.when(is_text, F.try_variant_get(v, "$.results[0].generated_text", "string"))
    ok200 = (F.col("status") == 200) & is_text
    return parsed.select(
        *responses.columns,
        F.when(F.col("status") == 200, text).otherwise(F.col("body")).alias("text"),
        F.coalesce(ok200, F.lit(False)).alias("ok"))


def final_responses(parsed: DataFrame) -> DataFrame:
    """Per prompt, the response with the highest attempt; ties by later
    ``received_at``, then higher ``response_id``. Duplicate deliveries (same
    response id) count once. A partial aggregate (``max_by``), so a prompt
    with many responses costs one row per task before the shuffle."""
    order = F.struct("attempt", "received_at", "response_id")
    keep = F.struct("response_id", "attempt", "status", "text", "ok", "received_at")
    best = parsed.groupBy("prompt_id").agg(F.max_by(keep, order).alias("r"))
    return best.select("prompt_id", *[F.col(f"r.{c}").alias(c) for c in
                                      ["response_id", "attempt", "status", "text", "ok",
                                       "received_at"]])


def collate(prompts: DataFrame, prompt_texts: DataFrame, finals: DataFrame) -> DataFrame:
    """One report per project: prompt text, a space, the final text (empty when
    NULL) and a newline per entry, in script-name (then prompt id) order."""
    entries = (prompts.select("prompt_id", "project_id", "script_name")
               .join(prompt_texts.select("prompt_id", "prompt_text"), "prompt_id")
               .join(finals.select("prompt_id", "text"), "prompt_id")
               .select("project_id", "script_name", "prompt_id",
                       F.concat("prompt_text", F.lit(" "), F.coalesce("text", F.lit("")),
                                F.lit("\n")).alias("entry")))
    return (entries.groupBy("project_id")
            .agg(F.count("*").alias("n_prompts"),
                 F.sort_array(F.collect_list(F.struct(
                     F.encode("script_name", "UTF-8").alias("k"), "prompt_id", "entry")))
                 .alias("es"))
            .select("project_id", "n_prompts", F.array_join(F.col("es.entry"), "").alias("report")))


def write_reports(prompts: DataFrame, prompt_texts: DataFrame, finals: DataFrame,
                  folder: str) -> None:
    """Write each project's report as text, one folder per project.

    Entries are range-partitioned on (project, script name, prompt id) and
    written in order, so a large project spans several ordered part files
    instead of one task; reading a project folder's parts in name order
    gives its report.
    """
    entries = (prompts.select("prompt_id", "project_id", "script_name")
               .join(prompt_texts.select("prompt_id", "prompt_text"), "prompt_id")
               .join(finals.select("prompt_id", "text"), "prompt_id")
               .select("project_id", F.encode("script_name", "UTF-8").alias("_k"), "prompt_id",
                       F.concat("prompt_text", F.lit(" "), F.coalesce("text", F.lit("")))
                       .alias("value")))
    n = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (entries.repartitionByRange(n, "project_id", "_k", "prompt_id")
     .sortWithinPartitions("project_id", "_k", "prompt_id")
     .select("project_id", "value")
     .write.mode("overwrite").partitionBy("project_id").text(folder))


def outcomes(parsed: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per model, attempt and status: responses and usable ones."""
    dedup = parsed.dropDuplicates(["response_id"])
    return (dedup.join(prompts.select("prompt_id", "model_id"), "prompt_id")
            .groupBy("model_id", "attempt", "status")
            .agg(F.count("*").alias("n_responses"),
                 F.sum(F.col("ok").cast("long")).alias("n_ok")))


def prompts_without_output(prompts: DataFrame, parsed: DataFrame,
                           finals: DataFrame) -> DataFrame:
    """Prompts with no ok response: attempts made and the final status."""
    per = parsed.groupBy("prompt_id").agg(
        F.count_distinct("response_id").alias("n_attempts"),
        F.max(F.col("ok").cast("int")).alias("_any_ok"))
    return (prompts.select("prompt_id", "script_name")
            .join(per, "prompt_id", "left")
            .where(F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
            .join(finals.select("prompt_id", F.col("status").alias("last_status")),
                  "prompt_id", "left")
            .select("prompt_id", "script_name",
                    F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                    "last_status"))


def latency(prompts: DataFrame, finals: DataFrame) -> DataFrame:
    """Per model: delay in seconds from prompt creation to its final response."""
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000)
    d = finals.join(prompts.select("prompt_id", "model_id", "created_at"), "prompt_id").select(
        "model_id", delay.alias("d"))
    return d.groupBy("model_id").agg(
        F.count("*").alias("n_prompts"),
        F.floor(F.min("d")).cast("bigint").alias("min_s"),
        F.floor(F.max("d")).cast("bigint").alias("max_s"),
        F.avg("d").alias("mean_s"))


# ---------------------------------------------------------------- queries

def _tables(spark, folder):
    return (read_table(spark, folder, "prompts"), read_table(spark, folder, "prompt_examples"))


def build_prompts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Few-shot prompt text per prompt."""
    return build_prompts(*_tables(spark, folder))


def build_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """JSON request body per prompt."""
    prompts, examples = _tables(spark, folder)
    return build_requests(prompts, build_prompts(prompts, examples))


def parse_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Generated text and ok flag per raw response."""
    parsed = parse_responses(read_table(spark, folder, "generation_responses"))
    return parsed.select("response_id", "prompt_id", "attempt", "status", "text", "ok")


def _finals(spark, folder):
    return final_responses(parse_responses(read_table(spark, folder, "generation_responses")))


def final_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Final parsed response per prompt."""
    return _finals(spark, folder).drop("received_at")


def collate_query(spark: SparkSession, folder: str) -> DataFrame:
    """One report per project, also written as text files."""
    prompts, examples = _tables(spark, folder)
    texts = build_prompts(prompts, examples)
    finals = _finals(spark, folder)
    write_reports(prompts, texts, finals, os.path.join(work_folder(spark, "reports"), "reports"))
    return collate(prompts, texts, finals)


def outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and usable ones per model, attempt and status."""
    return outcomes(parse_responses(read_table(spark, folder, "generation_responses")),
                    read_table(spark, folder, "prompts"))


def without_output_query(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with no successful generation."""
    parsed = parse_responses(read_table(spark, folder, "generation_responses"))
    return prompts_without_output(read_table(spark, folder, "prompts"), parsed,
                                  final_responses(parsed))


def latency_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, delay from prompt creation to final response."""
    return latency(read_table(spark, folder, "prompts"), _finals(spark, folder))


def run_generation(spark: SparkSession, folder: str, model_factory: Callable[[], TextModel],
                   out_folder: str, max_parallel: int | None = None) -> DataFrame:
    """Build prompts and requests, generate with the supplied model, store the
    raw responses, parse them and write the per-project reports. Returns the
    parsed responses as stored."""
    prompts, examples = _tables(spark, folder)
    texts = build_prompts(prompts, examples)
    requests = build_requests(prompts, texts)
    raw_path = os.path.join(out_folder, "responses")
    batch_generate(requests, model_factory, max_parallel).write.mode("overwrite").parquet(raw_path)
    stored = spark.read.parquet(raw_path)
    parsed = parse_responses(stored.select(
        F.monotonically_increasing_id().alias("response_id"), "prompt_id",
        F.lit(1).alias("attempt"), "status", "body", F.current_timestamp().alias("received_at")))
    finals = final_responses(parsed)
    write_reports(prompts, texts, finals, os.path.join(out_folder, "reports"))
    return parsed.select("prompt_id", "status", "text", "ok")


def resume_generation(spark: SparkSession, prompts: DataFrame, examples: DataFrame, responses: DataFrame,
                      model_factory: Callable[[], TextModel], folder: str, max_parallel: int | None = None) -> DataFrame:
    """Finish a batch: send only prompts without usable output, then write every project's report.

    New responses are stored below ``folder`` before anything uses them, and count as ``responses``
    in the next run with that folder. A prompt with an ok response keeps the one with the highest
    attempt. Each other prompt is sent once; a failing call gives a failed response. One row per prompt.
    """
    store = os.path.join(folder, "responses")
    columns = ["response_id", "prompt_id", "attempt", "status", "body", "received_at"]
    schema = responses.select(*columns).schema
    known = responses.select(*columns).unionByName(read_or_empty(spark, store, schema)) \
        .join(prompts.select("prompt_id"), "prompt_id", "left_semi")
    parsed = StoredTable(parse_responses(known).drop("body"), "parsed-responses")
    usable = final_responses(parsed.read().where("ok"))
    texts = build_prompts(prompts, examples)
    waiting = prompts.join(usable, "prompt_id", "left_anti")
    attempts = parsed.read().groupBy("prompt_id").agg(F.max("attempt").alias("attempts"))
    highest = responses.unionByName(read_or_empty(spark, store, schema), allowMissingColumns=True) \
        .agg(F.coalesce(F.max("response_id"), F.lit(0))).first()[0]

    answers = batch_generate(build_requests(waiting, texts), model_factory, max_parallel) \
        .withColumns({"response_id": F.lit(highest + 1) + F.monotonically_increasing_id(),
                      "received_at": F.current_timestamp()}) \
        .join(attempts, "prompt_id", "left") \
        .withColumn("attempt", (F.coalesce("attempts", F.lit(0)) + 1).cast("int"))
    new = StoredTable(answers.select(*[F.col(field.name).cast(field.dataType) for field in schema]), "new-responses")
    new.read().write.mode("append").parquet(store)

    wanted = ["prompt_id", "attempt", "status", "text", "ok"]
    done = StoredTable(usable.select(*wanted, F.lit(False).alias("resent")).unionByName(
        parse_responses(new.read()).select(*wanted, F.lit(True).alias("resent"))), "batch-outputs")
    parsed.drop()
    new.drop()
    write_reports(prompts, texts, done.read(), os.path.join(folder, "reports"))
    return done.read().select("prompt_id", "resent", "attempt", "status", "text", "ok")
