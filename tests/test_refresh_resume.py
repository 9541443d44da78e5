"""Tables refreshed under readers, and generation batches that go on where they stopped."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import generation as G
from ledgerloom.plans import lake
from ledgerloom.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readers_see_one_whole_file(spark, scale):
    folder = os.path.join(data_root(), scale)
    files, lines = (read_table(spark, folder, name) for name in ("landed_files", "file_lines"))
    seen = {}
    for row in lake.refresh_under_readers_query(spark, folder).collect():
        seen.setdefault((row.process_id, row.moment), Counter())[tuple(row)[2:]] += 1
    order = [r.process_id for r in files.where("kind = 'summary_txt'").orderBy("process_id").collect()]
    assert len(order) > 1
    before = Counter()
    for process_id in order:
        own = lake.parse_delimited(lake.scan_text_lines(files.where(F.col("process_id") == process_id), lines), keep=())
        assert seen.get((process_id, "stopped"), Counter()) == before
        before = Counter(map(tuple, own.collect()))
        assert seen.get((process_id, "finished"), Counter()) == before
    assert before == Counter(map(tuple, lake.text_to_table_query(spark, folder).collect()))


def model_that(fails: bool):
    """A stand-in model: fails every call, or answers with the length of the prompt."""
    class Model:
        def generate(self, body):
            if fails:
                raise RuntimeError("no connection")
            return 200, json.dumps({"results": [{"generated_text": str(len(json.loads(body)["input"]))}]})
    return Model


def test_only_prompts_without_output_are_sent(spark, sf0001, tmp_path):
    prompts, examples, responses = (
        read_table(spark, sf0001, name) for name in ("prompts", "prompt_examples", "generation_responses"))
    missing = {r.prompt_id: r.n_attempts for r in G.without_output_query(spark, sf0001).collect()}
    assert missing

    def run(fails):
        rows = G.resume_generation(spark, prompts, examples, responses, model_that(fails), str(tmp_path)).collect()
        assert len(rows) == prompts.count()
        return {r.prompt_id: r for r in rows}

    first, second, third = run(True), run(False), run(False)
    assert {key for key, row in first.items() if row.resent} == set(missing)
    assert all(first[key].status == 500 and not first[key].ok and "no connection" in first[key].text for key in missing)
    assert {key for key, row in second.items() if row.resent} == set(missing)
    assert all(second[key].attempt == first[key].attempt + 1 and second[key].ok for key in missing)
    assert not any(row.resent for row in third.values())
    assert {key: row.text for key, row in third.items()} == {key: row.text for key, row in second.items()}
    reports = spark.read.text(str(tmp_path / "reports"))
    assert {str(r.project_id) for r in reports.select("project_id").distinct().collect()} == {
        r.project_id for r in prompts.select("project_id").distinct().collect()}
