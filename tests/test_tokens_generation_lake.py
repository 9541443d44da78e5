"""Token, generation and lake-load cases on rows built here."""

import base64
import datetime as dt
import json

from ledgerloom.plans import generation, lake, tokens

NOW = dt.datetime(2023, 11, 14, 22, 13, 20, tzinfo=dt.timezone.utc)   # epoch second 1700000000


def _b64url(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj, separators=(",", ":")).encode()
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def _token(payload, header=None) -> str:
    # Unsigned tokens made up for the test; the signature part is a placeholder.
    return f"{_b64url(header or {'alg': 'none'})}.{_b64url(payload)}.x"


def test_token_claims_expiry_and_due(spark):
    log = spark.createDataFrame([
        (1, "s", NOW, _token({"sub": "???>>>", "exp": 1700000061})),
        (2, "s", NOW, _token({"exp": 1700000060})),
        (3, "s", NOW, _token({"exp": 1699999990})),
        (4, "s", NOW, _token({"sub": "u"})),
        (5, "s", NOW, _token({"exp": "1700000100"})),
        (6, "s", NOW, "a.b"),
        (7, "s", NOW, "a.b.c.d"),
        (8, "s", NOW, "Bearer " + _token({"exp": 1700000100})),
        (9, "s", NOW, None),
        (10, "s", NOW, _b64url({"alg": "none"}) + "." + _b64url(b"not json") + ".x"),
        (11, "s", NOW, _token({"exp": 1700000100}) .replace(".x", "") + "==.x"),
    ], "token_id bigint, service string, logged_at timestamp, token string")
    checked = {r["token_id"]: r for r in tokens.with_expiry(tokens.decode(log)).collect()}
    payload_part = log.where("token_id = 1").first()["token"].split(".")[1]
    assert "-" in payload_part and "_" in payload_part
    assert checked[1]["sub"] == "???>>>" and checked[1]["seconds_left"] == 61
    assert checked[1]["due"] is False
    assert checked[2]["seconds_left"] == 60 and checked[2]["due"] is True
    assert checked[3]["seconds_left"] == -10 and checked[3]["due"] is True
    assert checked[4]["exp"] is None and checked[4]["due"] is True and checked[4]["well_formed"]
    assert checked[5]["exp"] is None and checked[5]["well_formed"]
    reasons = {i: checked[i]["malformed_reason"] for i in checked}
    assert reasons[6] == "parts" and reasons[7] == "parts" and reasons[9] == "null"
    assert reasons[8] == "alphabet" and reasons[10] == "decode"
    assert checked[6]["header"] is None and checked[6]["sub"] is None
    assert checked[11]["well_formed"] and checked[11]["exp"] == 1700000100


def test_prompt_text_and_request_round_trip(spark):
    prompts = spark.createDataFrame(
        [(1, "b.py", "m", "p", "q2", ("greedy", 50, 60, None, 1.0), NOW),
         (2, "a.py", "m", "p", 'say "hi"\n\\ü', ("greedy", 50, 1, ["\n\n"], 1.0), NOW)],
        "prompt_id bigint, script_name string, model_id string, project_id string, "
        "question string, parameters struct<decoding_method string, max_new_tokens int, "
        "min_new_tokens int, stop_sequences array<string>, repetition_penalty double>, "
        "created_at timestamp")
    examples = spark.createDataFrame([(1, 5, "q1", "a1"), (1, 2, "q0", None)],
                                     "prompt_id bigint, position int, input string, output string")
    texts = {r["prompt_id"]: r for r in generation.build_prompts(prompts, examples).collect()}
    assert texts[1]["prompt_text"] == ("Input:\nq0\n\nOutput:\n\n\n"
                                       "Input:\nq1\n\nOutput:\na1\n\n"
                                       "Input:\nq2\n\nOutput:\n")
    assert texts[1]["n_examples"] == 2 and texts[2]["n_examples"] == 0
    reqs = {r["prompt_id"]: r for r in
            generation.build_requests(prompts, generation.build_prompts(prompts, examples)).collect()}
    body = json.loads(reqs[2]["body"])
    assert body["input"] == 'Input:\nsay "hi"\n\\ü\n\nOutput:\n'
    assert body["parameters"]["stop_sequences"] == ["\n\n"]
    assert reqs[1]["valid_params"] is False and reqs[2]["valid_params"] is True


def test_parse_and_final_responses(spark):
    t = NOW
    responses = spark.createDataFrame([
        (1, 1, 1, 429, "slow down", t),
        (2, 1, 2, 200, '{"results":[{"generated_text":"a"},{"generated_text":"b"}]}', t),
        (2, 1, 2, 200, '{"results":[{"generated_text":"a"},{"generated_text":"b"}]}', t),
        (3, 2, 1, 200, '{"results":[]}', t),
        (4, 3, 1, 200, '{"results":[{"generated_text":"x"}', t),
        (5, 3, 1, 503, "err", t + dt.timedelta(seconds=1)),
    ], "response_id bigint, prompt_id bigint, attempt int, status int, body string, "
       "received_at timestamp")
    parsed = {(r["response_id"]): r for r in generation.parse_responses(responses).collect()}
    assert parsed[1]["text"] == "slow down" and parsed[1]["ok"] is False
    assert parsed[2]["text"] == "a" and parsed[2]["ok"] is True
    assert parsed[3]["text"] is None and parsed[3]["ok"] is False
    assert parsed[4]["text"] is None and parsed[4]["ok"] is False
    finals = {r["prompt_id"]: r["response_id"] for r in
              generation.final_responses(generation.parse_responses(responses)).collect()}
    assert finals == {1: 2, 2: 3, 3: 5}


def test_summary_lines_and_mapping(spark):
    lines = spark.createDataFrame([
        (1, 1, "c1,3,120,300,45.5"), (1, 2, '"c2","1","7","9","2.0"'),
        (1, 3, 'c3,2,5,9,"1,234.50"'), (1, 4, "c4,2"), (1, 5, "c5,,,,"),
        (1, 6, "a,b,c,d,e,f"), (1, 7, ""), (1, 8, "c8, 7 ,1.5,2147483648,x"),
    ], "file_id bigint, line_no int, value string")
    parsed = {r["line_no"]: r for r in lake.parse_delimited(lines).collect()}
    as_list = {k: [v[c] for c in lake.SUMMARY_FIELDS] for k, v in parsed.items()}
    assert as_list[2] == ["c2", "1", "7", "9", "2.0"]
    assert as_list[3] == ["c3", "2", "5", "9", "1"]
    assert as_list[4] == ["c4", "2", None, None, None]
    assert as_list[5] == ["c5", "", "", "", ""]
    assert as_list[6] == ["a", "b", "c", "d", "e"]
    assert as_list[7] == ["", None, None, None, None]
    mapped = {r["line_no"]: r for r in
              lake.apply_mapping(lake.parse_delimited(lines), lake.SUMMARY_MAPPING,
                                 keep=["line_no"]).collect()}
    assert mapped[8]["frequency"] == 7 and mapped[8]["recency"] is None
    assert mapped[8]["tenure"] is None and mapped[8]["monetary_value"] is None
    assert str(mapped[1]["monetary_value"]) == "45.50"


def test_bulk_file_all_or_nothing(spark, tmp_path):
    files = spark.createDataFrame(
        [(1, "/b1.csv", "bulk_csv", 1, 1, NOW, NOW), (2, "/b2.csv", "bulk_csv", 1, 2, NOW, NOW),
         (3, "/b3.csv", "bulk_csv", 1, 3, NOW, NOW)],
        "file_id bigint, path string, kind string, spec_id bigint, process_id bigint, "
        "extracted_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame(
        [(1, 0, '1,"say ""hi"", ok",,,2.00,,'), (1, 1, "2,b,,,3.00,,"),
         (2, 0, "3,c,,,1.00,,"), (2, 1, "5,ed,,,oops,,")],
        "file_id bigint, line_no int, line string")
    path = str(tmp_path / "accounts")
    from ledgerloom.plans.vault import BUSINESS_SCHEMA
    spark.createDataFrame([], BUSINESS_SCHEMA).write.parquet(path)
    outcomes = {r["file_id"]: r for r in lake.bulk_copy(files, lines, path).collect()}
    assert outcomes[1]["loaded"] and outcomes[1]["n_rows"] == 2
    assert not outcomes[2]["loaded"] and outcomes[2]["first_bad_line_no"] == 1
    assert outcomes[3]["loaded"] and outcomes[3]["n_rows"] == 0
    table = spark.read.parquet(path)
    assert sorted(r["name"] for r in table.collect()) == ['b', 'say "hi", ok']
    lake.bulk_copy(files, lines, path)
    assert spark.read.parquet(path).count() == 4

