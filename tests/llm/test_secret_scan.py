"""Secret scan against plain matching. All credentials and keys here are made up for the test."""

from __future__ import annotations

import random
import re
import string

from tabfeed.llm.secret_scan import Novelty, find_secrets

RUNS = {"assign": re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                             re.IGNORECASE | re.ASCII),
        "access": re.compile("(AKIA[A-Z0-9]+)"), "hex": re.compile("([0-9a-f]+)")}
LEAST = {"assign": 6, "access": 20, "hex": 24}
RANDOM = random.Random(5)


def made_up(n: int, letters: str = string.ascii_letters + string.digits) -> str:
    return "".join(RANDOM.choice(letters) for _ in range(n))


def test_known_forms_equal_plain_matching(spark):
    parts = ["token = ", "Pass", "password:'", "API_KEY=\"", "ſecret=abcdefgh", "apikey = x", "AKIA", made_up(16, "ABC123"),
             "abcdef0123", "deadbeef" * 3, " ", "é", "==", "token=token=", "𝒳", "secret", "\n", "passwd=  abc.def/g"]
    texts = ["".join(RANDOM.choice(parts) for _ in range(RANDOM.randrange(30))) for _ in range(500)]
    rows = list(enumerate([*texts, None, "", "ab12" * 40_000]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, secrets string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] != "novel"]
             for r in find_secrets(docs.repartition(3)).collect()}
    for i, text in rows:
        plain = [(kind, *m.span()) for kind, run in RUNS.items() for m in run.finditer(text or "")
                 if len(m[1]) >= LEAST[kind]]
        assert found[i] == sorted(plain, key=lambda s: (s[1], list(RUNS).index(s[0])))


def test_random_strings_are_novel_and_names_are_not(spark):
    names = ["session_key_manager2", "privateKeyStore2019", "auth-token-refresh-handler1", "keyboard_layout_v12"]
    keys = [made_up(RANDOM.randrange(24, 44)) for _ in range(40)]
    rows = [(i, f"def connect(): # the private key\n    client.login({k}) # {names[i % 4]}") for i, k in enumerate(keys)]
    rows += [(100 + i, f"import auth\nfrom auth.key import {names[i % 4]}\n{names[i % 4]}()") for i in range(40)]
    rows += [(200, f"The product code {keys[0]} stands in no sensitive place")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s for s in r["secrets"] if s["kind"] == "novel"] for r in find_secrets(docs).collect()}
    for i, k in enumerate(keys):
        assert [rows[i][1][s["start"]:s["end"]] for s in found[i]] == [k]
    assert not any(found[i] for i in range(100, 140)) and not found[200]


def test_what_is_around_explains_a_string():
    added, key = Novelty(b""), made_up(32)
    assert added(f"key {key}", key, "") < 0.3 < 0.75 < added("key ", key, "")


def test_no_texts(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
