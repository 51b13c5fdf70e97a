"""Each corpus operator against a brute-force version of its result on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabfeed.llm import (exact_dedup, jaccard_join, mixing, packing,
                         paragraph_sketch, tokens, toxicity, unigram_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, fold: bool = False) -> list[str]:
    found = WORD.findall(text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if fold else found


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_exact_copies(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    expected = {}
    for t, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            expected[i] = keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()
    found = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.copy_groups(docs).collect()}
    assert found == expected
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by handing out words in ever smaller rounds to the sources that still take some."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    for _ in range(2000):
        takers = [s for s in order if target[s] < most * sizes[s]]
        given = {s: min(left * weight[s] / sum(weight[t] for t in takers), most * sizes[s] - target[s]) for s in takers}
        for s, n in given.items():
            target[s] += n
        left -= sum(given.values())
    return target


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_plan(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    source = {i: f"s{i % 4}" if i % 5 else None for i in texts}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    targets = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]], rel=1e-6)
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())
    assert all(r["taken"] == r["size"] * r["copies"] and r["copies"] <= 2 for r in rows)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_plan(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    clashing = docs.withColumns({"seed": docs["n"], "copy": docs["n"], "document": docs["n"], "no_source": docs["n"]})
    found = mixing.mixed(clashing)
    assert found.columns == clashing.columns
    assert Counter(r["doc_id"] for r in found.where("seed = 7 AND no_source = 7").collect()) == +Counter(again)


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, length=128).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
    for i, t in texts.items():
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        found = [(r["start"], r["length"], r["ids"]) for r in sorted(pieces[i], key=lambda r: r["piece"])]
        assert found == [(a, len(ids[a:a + 128]), ids[a:a + 128].tolist())
                         for a in range(0, len(ids), 128)]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 128
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 128) * 1.05 + 1


def test_local_search_empties_a_bin():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 30 places; three bins of ten suffice
    start = [[0, 5], [1, 6], [2], [3, 4]]
    found = packing.local_search(lengths, start, 10)
    assert sorted(i for b in found for i in b) == list(range(7))
    assert len(found) == 3 and all(sum(lengths[i] for i in b) == 10 for b in found)


def test_token_ids_move_only_once(docs):
    plan = packing.pack(docs, tokenizer("word_bpe_49k.json"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_ids_of_a_small_vocabulary_move_in_two_bytes(docs):
    rows = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 2048, 0).collect()
    assert rows and all(len(r["ids"]) == 2 * r["length"] for r in rows)
    wide = packing.pack(docs.limit(5), tokenizer("word_bpe_49k.json"), end_id=70_000).collect()
    assert {r["ids"][-1] for r in wide} == {70_000}


def test_words_are_encoded_as_in_their_text(monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), tokens.WordEncoder(path, most=12)
    made_up = ["Stone stone, STONE!!! stone%%% (stone) stone's 'stone' stone9. 9, ... é, É!", "<|ENDOFTEXT|> <|endoftext|>",
               "İstanbul, ΣΑΣ. ΣΑΣ!! e\u0301, E\u0301. ﬁn, \u212a!"]
    for text in made_up * 2:
        found, = [i.tolist() for i in encoder.encode([text]) if len(i)]
        assert found == plain.encode(text, add_special_tokens=False).ids
    # Only closing marks tell these words apart, so their letters are encoded once.
    encoder, seen = tokens.WordEncoder(path), []
    encode = encoder._encode_stems
    monkeypatch.setattr(encoder, "_encode_stems", lambda stems: seen.extend(stems) or encode(stems))
    for text in ("pebble", "Pebble,", "PEBBLE%%%"):
        list(encoder.encode([text]))
    assert seen == ["pebble"]


def test_packed_documents_digest_the_ids(spark, docs, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids = {(r["doc_id"], r["piece"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes())
           for r in packing.pack(docs, path).collect()}
    made = packing.packed_documents(spark, str(tmp_path), path).collect()
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in made} == ids


def test_token_counts_match_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = tokenizer("piece_bpe_32k.model")
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *unigram_counts.scored_pieces(path)], 0, False))
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace("▁", "always")])
    found = {r["doc_id"]: r["n_tokens"] for r in unigram_counts.token_counts(docs, path).collect()}
    assert found == {i: len(plain.encode(t or "").ids) for i, t in texts.items()}


def test_near_copies_link_as_in_a_full_comparison(docs, texts):
    sets = {}
    for i, t in texts.items():
        ws = words(t, True)
        sets[i] = {tuple(ws)} if 0 < len(ws) < 4 else {tuple(ws[k:k + 4]) for k in range(len(ws) - 3)}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in texts):
            break
    found = {r["doc_id"]: tuple(r)[1:] for r in jaccard_join.near_copies(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}


def test_sketches_recover_all_differences(docs, texts):
    cut = re.compile(paragraph_sketch.PARAGRAPH)
    order = sorted(texts, reverse=True)
    rows = {r["doc_id"]: r for r in paragraph_sketch.fingerprints(docs).collect()}
    for at, i in enumerate(order):
        own, after = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + after[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, name in ((edited, "near_edited"), (after, "near_next")):
            a, b = Counter(cut.findall(own)), Counter(cut.findall(other))
            total = sum((a + b).values())
            differ = sum(((a - b) + (b - a)).values())
            assert rows[i][name] == pytest.approx(1 - differ / total if total else 1.0)
    assert rows[80]["fingerprint"] == rows[82]["fingerprint"]


def test_differences_name_the_digests(spark):
    shared = list(range(1 << 20, (1 << 20) + 50))
    many = [i * 7919 + 1 for i in range(60)]
    rows = [(1, shared + [5, 5, 9], shared + [9, 77]), (2, shared, shared), (3, many, [])]
    made = paragraph_sketch.differences(spark.createDataFrame(rows, "id long, a array<long>, b array<long>"))
    found = {r["id"]: [tuple(p) for p in r["found"]] for r in made.collect()}
    assert found == {1: [(5, 2), (77, -1)], 2: [], 3: [(d, 1) for d in many]}


def test_toxic_words_decide(spark):
    # Made-up insults stand for toxic language.
    import random

    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=60) + (rng.choices(["zurk", "blorgish", "frumpen"], k=4)
                                                      if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(400)] + [(400, None, None), (401, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity(table.drop("toxic"), table.drop("text")).collect()}
    assert all(found[i]["predicted"] == toxic for i, _, toxic in rows[:400])
    assert found[400]["predicted"] == found[401]["predicted"] == 0


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(4)
    terms = 900

    def vector(n):
        return np.unique((terms * rng.random(n) ** 3).astype(np.int32), return_counts=True)

    vectors = [vector(rng.integers(0, 80)) for _ in range(700)]
    vectors += vectors[:30]  # ties
    ids = rng.permutation(len(vectors)).tolist()
    weights = rng.random(terms) * 9 + 0.1
    index = toxicity.ExampleIndex(weights, vectors, [i % 2 for i in ids], ids)

    def dense(own):
        made = np.zeros(terms)
        made[own[0]] = (1 + np.log(own[1])) * weights[own[0]]
        return made / max(np.linalg.norm(made), 1e-300)

    table = np.array([dense(v) for v in vectors])
    for query in [*vectors[:40], *[vector(n) for n in (0, 1, 1, 2, 5, 30, 300)]]:
        near = table @ dense(query)
        expected = sorted((-round(c, 5), i) for c, i in zip(near, ids) if c > 0)[:15]
        at, found = index.nearest(*query, 15)
        assert found == pytest.approx([-c for c, _ in expected], abs=2e-5)
        cosine = dict(zip(ids, near))
        assert [cosine[i] for i in index.ids[at].tolist()] == pytest.approx(found.tolist(), abs=1e-5)


def test_whoever_shares_a_word_has_neighbours(spark):
    # "vile" stands for toxic language here.
    rows = [(i, f"{'vile ' if i % 3 == 0 else ''}plain{i % 7} common", int(i % 3 == 0)) for i in range(60)]
    rows += [(1000, "Common sense", None), (1001, "unheard of", None), (1002, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity(table.drop("toxic"), table.drop("text")).collect()}
    assert all(len(found[i]["neighbours"]) == 15 for i in [*range(60), 1000])
    assert found[1001]["neighbours"] == found[1002]["neighbours"] == []
