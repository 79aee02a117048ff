"""Corpus operators against brute force, round trips and hand-worked rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import chain, islice, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import (
    chat_repair,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_rules,
    substring_dedup,
    token_files,
    url_filter,
)
from fleetlens.llm.token_ids import TextEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


def _words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, odd rows, and clashing columns."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    texts: list[str | None] = []
    passage = _words(99, 60)
    for k in range(12):
        words = _words(k, 120)
        texts += [" ".join(words), " ".join(words).upper() if k % 2 else " ".join(words)]
        edited = words[:50] + ["new"] + words[51:]
        texts.append("\n".join([" ".join(edited[:70]), " ".join(edited[70:])]))
        texts.append(" ".join(_words(100 + k, 40) + passage + _words(200 + k, 30)))
    texts += [None, "", " \t\n", "one", "One", "a b c d", "same " * 90, "é\u00a0ü  x\r\ny ", "wide \x1c gap", " ".join(_words(7, 30000))]
    rows = [(k, t, "en" if k % 3 else None, None if k % 5 == 0 else f"s{k % 2}", "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false").coalesce(1)


def test_exact_duplicates_match_brute_force_even_when_hashes_collide(docs, texts):
    lower = {k: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for k, t in texts.items()}
    groups = Counter(lower.values())
    largest = {t: max(k for k in lower if lower[k] == t) for t in groups}
    want = {k: (largest[t], groups[t], largest[t] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in lower.items()}
    for digits in (32, 1):
        assert {r[0]: tuple(r)[1:] for r in exact_dedup.group_equal_texts(docs, digits).collect()} == want
    repeated = docs.unionByName(docs)
    kept = exact_dedup.drop_equal_texts(repeated)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(largest.values())


def test_quality_measurements_match_a_direct_count(docs, texts):
    ledger = quality_rules.rule_ledger(docs)
    for row in ledger.collect():
        text = texts[row["doc_id"]] or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), len(b"".join(words).decode()), len(covered), len(lines) - len(set(lines))
        )
    judged = quality_rules.apply_policy(ledger)
    report = {r["rule"]: r["failing"] for r in quality_rules.ablations(ledger).collect()}
    assert report["too_few_words"] == judged.where("n_words < 50").count()
    assert quality_rules.drop_poor_documents(docs).columns == docs.columns


def _near_groups(texts):
    sets = {k: set(jaccard_join.shingles(t).tolist()) for k, t in texts.items()}
    root = {k: k for k in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in texts}


def _found_groups(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_groups(docs).collect()}


@pytest.mark.parametrize(("region", "pivots"), [(1000, 16), (2, 1)])
def test_near_duplicates_match_brute_force(docs, texts, monkeypatch, region, pivots):
    monkeypatch.setattr(jaccard_join, "REGION_DOCS", region)
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    assert _found_groups(docs) == _near_groups(texts)


@pytest.mark.parametrize("pivots", [2, 16])
def test_families_of_edited_copies_match_brute_force_when_divided(spark, monkeypatch, pivots):
    # Made-up texts: copies with one to eight changed words, so that many pairs lie near the limit.
    monkeypatch.setattr(jaccard_join, "REGION_DOCS", 12)
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    draw, texts = random.Random(3), {}
    for k in range(160):
        words = _words(k % 3, 150)
        for _ in range(draw.randint(1, 8)):
            words[draw.randrange(150)] = f"new{draw.randrange(40)}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = _near_groups(texts)
    assert 3 < len({c for _, c in want.values()}) < 150 and _found_groups(docs) == want


def test_pages_that_share_half_of_their_words_form_no_large_region(spark, monkeypatch):
    # Made-up pages of one site; every hundredth has an edited copy.
    compared = []
    frame, links = _words(1, 150), jaccard_join._blocks
    monkeypatch.setattr(jaccard_join, "_blocks", lambda a, b: compared.append(a.join(b, "region").count()) or links(a, b))
    texts = {k: " ".join(frame + _words(1000 + k, 150)) for k in range(3000)}
    texts |= {3000 + k: texts[100 * k] + " more" for k in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = _found_groups(docs)
    assert {k: c for k, (_, c) in got.items() if k != c} == {3000 + k: 100 * k for k in range(30)}
    assert compared and sum(compared) < 3000


@pytest.mark.parametrize("passages", [1000, 1])
def test_repeated_passages_match_brute_force(docs, texts, monkeypatch, passages):
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", passages)
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[k] == (len(w), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizer_s_own_ids(texts, name):
    content = tokenizer_json(name)
    direct = Tokenizer.from_str(content)
    odd = ["the <|ENDOFTEXT|> tea", "tea, \u2013, (tea)... e\u0301, \u4e2d. dogs' it's, 4\u00b2) \u00ff! \n, \n.tea", "a,\nb,", ", a","a\tb c", "x\u2003y z", "it's  <|endoftext|> 12 345\n\n", "\x85a b", "e\u0301 \u0301a", "\n", "ΑΣ ΑΣ"]
    some = [t or "" for t in texts.values()] + odd
    encoder = TextEncoder(content)
    for text, ids in zip(some, encoder.encode(some), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == direct.encode(text, add_special_tokens=False).ids


def test_token_files_return_what_was_written(spark, docs, texts, tmp_path):
    content = tokenizer_json("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), content)
    encoder, start = TextEncoder(content), 0
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for k in sorted(texts):
        ids = np.append(np.frombuffer(encoder.encode([texts[k] or ""])[0], encoder.dtype), 2).astype("<u4")
        assert (got[k]["start"], got[k]["n_tokens"], bytes(got[k]["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_packed_pieces_cover_every_token_once_without_gaps(docs, texts):
    content = tokenizer_json("word_bpe_49k.json")
    encoder = TextEncoder(content)
    pieces = packing.pack_documents(docs, content, length=256, lane_tokens=5000).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for k, text in texts.items():
        ids = np.append(np.frombuffer(encoder.encode([text or ""])[0], encoder.dtype), 2).astype("<u4")
        assert b"".join(x for _, x in sorted(by_doc[k])) == ids.tobytes()
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_packing_keeps_the_stored_mixture(spark, tmp_path):
    # Made-up texts: source b stands in the first half only.
    rows = [(k, f"word {k} " * 20, "b" if k < 200 and k % 2 else "a") for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    pieces = packing.pack_documents(stored, tokenizer_json("word_bpe_49k.json"), length=256, lane_tokens=4000, as_stored=True).collect()
    order = list(dict.fromkeys(p["doc_id"] for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))))
    assert sorted(order) == list(range(400))
    for source in (0, 1):
        own = [k for k in order if (k < 200 and k % 2) == source]
        assert own == sorted(own)
    assert all(abs(at - k) < 60 for at, k in enumerate(order))


def test_round_robin_follows_the_target_shares():
    order = packing.round_robin([10] * 200, ["a"] * 100 + ["b"] * 100, {"a": 30, "b": 10}, {"a": 0, "b": 0})
    assert sorted(order) == list(range(200)) and sum(k < 100 for k in order[:40]) == 30


@pytest.mark.parametrize("weights", [[0.7, 0.2, 0.1, 1e-9], [0.5] + [0.5 / 19] * 19, [0.5] + [0.5 / 3000] * 3000])
def test_every_source_stays_within_a_block_of_its_given_weight(weights):
    n, had = 20_000, Counter()
    schedule = list(islice(mixing.schedule_blocks(weights, [n] * len(weights)), n))
    assert [slot for *_, slot in schedule] == list(range(n))
    assert all(release <= slot < deadline for _, _, release, deadline, slot in schedule)
    for queue, *_, slot in schedule:
        had[queue] += 1
        if slot % 97 == 0 or slot < 1000:
            assert all(abs(had[q] - (slot + 1) * w / sum(weights)) < 1 + 1e-6 for q, w in enumerate(weights))


def test_weights_hold_for_any_number_of_sources(spark):
    # Made-up texts: the smallest of 2,100 sources has half of the weight.
    rows = [(k, "x" * (99 if k < 2100 else 9), f"s{min(k, 2100)}") for k in range(2150)]
    weights = {f"s{k}": 1.0 for k in range(2100)} | {"s2100": 2100.0}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = mixing.schedule_sources(docs, weights, block_chars=10)
    assert placed.where("source = 's2100' and slot < 101").count() == 50 and placed.count() == 2150


def test_blocks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 20)
    docs = spark.createDataFrame([(k, "x" * 9, "ab"[k % 3 == 0]) for k in range(600)], "doc_id long, text string, source string")
    placed = mixing.schedule_sources(docs, {"a": 1.0, "b": 1.0}, block_chars=10).collect()
    assert len(placed) == 600 and len({(r["queue"], r["block"]) for r in placed}) <= 22
    slots = {r["slot"]: r["source"] for r in placed}
    assert all({slots[k], slots[k + 1]} == {"a", "b"} for k in range(0, 12, 2))


def test_mixing_keeps_every_row_and_column(docs, texts):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(r["doc_id"] for r in mixed.collect()) == sorted(texts)
    assert mixing.schedule_sources(docs, {"s0": 3.0, None: 1.0}, block_chars=100).where("slot between release and deadline - 1").count() == len(texts)


def test_addresses_are_judged_by_the_longest_rule(spark):
    urls = [
        "http://WWW.Example.org/es/1", "https://example.org/en/12?x", "https://a.org/", "https://notorg/", "x://b.com/de/#t",
        None, "", "no address", "http://casinowin.example.net/en", "http://blog.example.net/en",
    ]
    rows = [(k, u, f"<p>casino win blog {'win ' * k}</p>", "x") for k, u in enumerate(urls)]
    got = {r["page_id"]: r for r in url_filter.judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert [got[k]["rule"] for k in range(5)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/"]
    assert [got[k]["verdict"] for k in (0, 1, 2, 4, 5, 8, 9)] == ["block", "block", "allow", "block", "allow", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[7]["host"]) == ("www.example.org", "/es/1", "") and "casino" in got[8]["words"]
    assert url_filter.best_split("thecatsat", {"the": 9, "cat": 5, "cats": 1, "sat": 5, "at": 5}, 25) == ["the", "cat", "sat"]


def _judged(spark, hosts):
    # Made-up addresses and page texts.
    text = "<p>cheap pills free casino bonus lucky garden news</p>"
    rows = [(k, f"http://{host}/en", text) for k, host in enumerate(hosts)]
    judged = url_filter.judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r["host"]: (r["verdict"], sorted(r["words"])) for r in judged.collect()}


def test_registered_domains_are_split_and_scored(spark):
    got = _judged(spark, ["cheap-pills.com", "www.freecasinobonus.net", "freecasinobonus.co.uk:80", "gardennews.com"] + ["garden.net"] * 3)
    assert got["cheap-pills.com"] == ("block", ["cheap", "en", "pills"])
    assert got["www.freecasinobonus.net"] == ("block", ["bonus", "casino", "en", "free", "www"])
    assert got["freecasinobonus.co.uk:80"] == ("block", ["bonus", "casino", "en", "free"])
    assert got["gardennews.com"] == ("allow", ["en", "garden", "news"])


def test_unwanted_sites_are_known_by_inflected_and_by_learned_words(spark):
    bad = ["free-bets.example.net", "blog.adult-x.example.net"] + [f"lucky-{w}.example.net" for w in ("gambling", "escorts", "loans", "jackpots")] * 3
    got = _judged(spark, [*bad, "lucky-free.example.net"] + ["garden-news.example.net", "blog.garden.example.net"] * 8)
    assert {h for h, (verdict, _) in got.items() if verdict == "block"} == {*bad, "lucky-free.example.net"}


def test_roles_are_repaired_at_least_cost_and_alike_in_blocks(spark):
    draw, rows = random.Random(4), []
    for c in range(12):
        rows += [(c, t, draw.choice(["user", "assistant", "system", "User ", None, "bot"]), f"t{t}", "x") for t in range(draw.randint(1, 9))]
    rows += [(50, None, "user", None, "x"), (None, 1, "assistant", "hi", "x"), (51, 1, "user", "a", "x"), (51, 1, "user", "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, action string")
    price = {"keep": 0, "merge": chat_repair.MERGE, "relabel": 0}

    def cost(found):
        total = Counter()
        for r in found:
            own = (r["role"] or "").strip().lower()
            change = 0 if own == r["new_role"] else chat_repair.RELABEL if own in chat_repair.ROLES else chat_repair.GUESS
            total[r["conv_id"]] += change + price[r["action"]] + (chat_repair.INSERT if r["inserted"] else 0)
        return total

    whole, blocks = (chat_repair.repair_conversations(turns, n).collect() for n in (1000, 2))
    assert len(whole) == len(blocks) == len(rows) - 1 and cost(whole) == cost(blocks)
    for c in range(12):
        last = "start"
        for r in sorted((r for r in blocks if r["conv_id"] == c), key=lambda r: r["turn"]):
            if r["action"] == "merge":
                assert r["new_role"] == last
            else:
                for role in filter(None, (r["inserted"], r["new_role"])):
                    assert role in chat_repair.LEGAL[last]
                    last = role


def _least_cost(roles):
    """Try every new role, merge and insertion for each turn."""
    best = None
    for chosen in product(chat_repair.ROLES, repeat=len(roles)):
        for merged in product((False, True), repeat=len(roles)):
            cost, last = 0, "start"
            for own, role, merge in zip(roles, chosen, merged, strict=True):
                cost += 0 if own == role else chat_repair.GUESS if own is None else chat_repair.RELABEL
                if merge:
                    cost += chat_repair.MERGE if role == last else 1000
                elif role not in chat_repair.LEGAL[last]:
                    between = any(role in chat_repair.LEGAL[x] for x in chat_repair.LEGAL[last])
                    cost += chat_repair.INSERT if between else 1000
                last = role
            best = cost if best is None else min(best, cost)
    return best


def test_no_repair_of_a_short_conversation_costs_less():
    for roles in chain.from_iterable(product((*chat_repair.ROLES, None), repeat=n) for n in (1, 2, 3, 4)):
        assert min(chat_repair.block_costs(list(roles))[0]) == _least_cost(roles), roles


def test_equal_turns_without_a_number_are_all_rendered(spark):
    # Made-up turns: the numbered one is repeated by a replay.
    rows = [(1, None, "user", "yes"), (1, None, "user", "yes"), (1, 3, "assistant", None), (1, 3, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for block_turns in (1000, 1):
        got = chat_repair.repair_conversations(turns, block_turns).collect()
        assert sorted(r["turn"] or 0 for r in got) == [0, 0, 3]
        assert sum(r["rendered"].endswith("yes") for r in got) == 2


def test_no_block_of_a_conversation_has_more_rows_than_allowed(spark):
    # Made-up turns: none has a conversation, and few have different numbers.
    rows = [(None, k % 3 or None, ("user", "assistant")[k % 2], f"t{k}") for k in range(500)] + [(1, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    blocks = chat_repair.divide_conversations(turns.withColumnRenamed("text", "turn_key"), 20)
    sizes = blocks.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.min(F.struct("turn", "role", "turn_key")).alias("a"), F.max(F.struct("turn", "role", "turn_key")).alias("z"))
    found = sizes.where("conv_id is null").orderBy("block").collect()
    assert sum(r["n"] for r in found) == 500 and max(r["n"] for r in found) <= 20
    key = lambda x: (x["turn"] or 0, x["role"], x["turn_key"])
    assert all(key(a["z"]) < key(b["a"]) for a, b in zip(found, found[1:], strict=False))
    assert chat_repair.repair_conversations(turns, 20).count() == 501


def test_languages_are_told_apart_on_held_out_documents(spark):
    kinds = {"xx": ["kra", "tok", "zim", "gru"], "yy": ["lea", "sui", "mae", "noi"]}
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(kinds[lang], k=40)), lang, "s") for k in range(200) for lang in [("xx", "yy")[k % 2]]]
    rows += [(1000, None, "xx", "s"), (1001, "12 + 3", "yy", "s"), (None, "kra tok", None, None)]
    got = language_id.label_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[k]["held_out"] == (zlib.crc32(str(k).encode()) % 4 == 2) for k in range(200))
    held = [r for r in rows[:200] if by_id[r[0]]["held_out"]]
    assert sum(by_id[r[0]]["lang_pred"] == r[2] for r in held) >= 0.95 * len(held) > 0
    assert (by_id[1000]["lang_pred"], by_id[1001]["lang_pred"]) == ("und", "und") and len(got) == len(rows)


def test_every_label_is_learned_from_all_parts_of_texts(spark, monkeypatch):
    # Made-up languages of three words each; the long text says where it is by digits.
    draw, seen = random.Random(2), []
    kinds = [_words(5000 + k, 3) for k in range(120)]
    rows = [(k, " ".join(draw.choices(kinds[k % 120], k=30)), f"l{k % 120:03}") for k in range(2400)]
    got = language_id.label_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    right = Counter(rows[r["doc_id"]][2] for r in got if r["lang_pred"] == rows[r["doc_id"]][2])
    assert len(right) > 115 and sum(right.values()) > 0.9 * len(rows)
    monkeypatch.setattr(language_id, "train", lambda texts, labels, languages: seen.extend(texts) or language_id.new_network(languages))
    long_text = "".join(f"{k:05}" for k in range(2000))
    language_id.label_languages(spark.createDataFrame([(k, long_text, "xx") for k in range(2000)], "doc_id long, text string, lang string"), 60)
    places = [long_text.index(t) for t in seen]
    assert min(places) < 2000 and max(places) > 7000


def test_gradients_match_finite_differences():
    net = {k: v.astype(np.float64) for k, v in language_id.new_network(3).items()}
    windows = np.random.default_rng(1).integers(1, 255, (4, language_id.WINDOW)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])
    grads = language_id.gradients(net, windows, labels)[1]
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-3, -2e-3):
            net[name][at] += step
            losses.append(language_id.gradients(net, windows, labels)[0])
        net[name][at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[at], rel=0.01)


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    content = tokenizer_json("word_bpe_49k.json")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    token_files.write_token_files(empty, str(tmp_path / "none"), content)
    for result in (
        exact_dedup.group_equal_texts(empty), exact_dedup.drop_equal_texts(empty), quality_rules.rule_ledger(empty),
        jaccard_join.near_duplicate_groups(empty), jaccard_join.drop_near_duplicates(empty), substring_dedup.remove_repeated_passages(empty),
        mixing.schedule_sources(empty), mixing.mix_sources(empty), packing.pack_documents(empty, content),
        language_id.label_languages(empty), url_filter.judge_addresses(pages), chat_repair.repair_conversations(turns),
        token_files.read_token_files(spark, str(tmp_path / "none")),
    ):
        assert result.count() == 0


def test_rows_without_ids_are_kept(spark, docs):
    some = docs.limit(6).withColumn("doc_id", F.lit(None).cast("long"))
    assert exact_dedup.group_equal_texts(some).count() == jaccard_join.near_duplicate_groups(some).count() == 6
    assert jaccard_join.drop_near_duplicates(some).count() == substring_dedup.remove_repeated_passages(some).count() == 6
    assert packing.pack_documents(some, tokenizer_json("word_bpe_49k.json")).agg(F.sum("length")).first()[0] > 0


def test_the_whole_pipeline_packs_clean_documents(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    sizes = {r[0]: (r[1], r[2]) for r in packed.groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()}
    assert sizes and all(a == b for a, b in sizes.values())
