"""Text operators against brute-force versions, over small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import (chat, decontaminate, language_model, licences, mixing, near_copies, personal_data,
                           quality_rules, repeated_text, toxicity)

WORD = re.compile("[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 977}x" for i in range(3000))
BASE = " ".join(f"word{i}" for i in range(60))
# made-up texts: null, empty, blank, very short and long ones, exact and near copies, shared passages, odd characters
TEXTS = [
    None, "", " \n\t", "One two", "one TWO", BASE, BASE.upper(), BASE.replace("word7 ", "other "),
    BASE.replace("word30 ", "x y z "), LONG, LONG + " tail", "é" * 120, "a" * 300, "prefix " + BASE[:250] + " suffix",
    "same line\nsame line\n\nsame line\n#$%", "bb " * 80, "Grüße an <alle> & [jeden] " * 6,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def words(text: str | None, lower: bool = True) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return WORD.findall(text)


def by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_near_copies(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert len(links) > 4
    assert by_id(near_copies.group_near_copies(docs)) == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.group_near_copies(empty).count() == 0


def without_repeats(texts: list[str | None]) -> dict:
    """Brute force: bytes, removed bytes, removed runs and digest of each text."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_text(docs, empty):
    assert by_id(repeated_text.remove_repeats(docs)) == without_repeats(TEXTS)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_suffixes_are_sorted_in_few_steps(monkeypatch):
    sorts = []
    monkeypatch.setattr(np, "unique", lambda *a, unique=np.unique, **k: sorts.append(1) or unique(*a, **k))
    stretches = [(i, 0, text.encode()) for i, text in enumerate([LONG[:9000], LONG[500:700], "a" * 300])]
    _, suffixes, owner, repeated = repeated_text._search(stretches)
    assert len(sorts) <= 3
    seen, expected = set(), []
    for _, _, text in stretches:
        for k in range(len(text) - 99):
            expected.append(text[k:k + 100] in seen)
            seen.add(text[k:k + 100])
    assert repeated.tolist() == expected


def test_passages_inside_many_texts_are_searched_in_parts(spark):
    # made-up texts that differ around two short passages; some hold them twice, some are equal
    own = ["".join(f"{(i % 190) * 7919 + k * k * 31:x} " for k in range(12)) for i in range(200)]
    texts = [o[:40 + i % 9] + BASE[:130] + o[40:] + BASE[:130 if i % 7 == 0 else 0] + "é" * (60 if i % 3 else 0)
             for i, o in enumerate(own)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = without_repeats(texts)
    assert by_id(repeated_text.remove_repeats(docs, part=16)) == expected
    assert by_id(repeated_text.remove_repeats(docs)) == expected


def test_quality_measures(docs, empty):
    expected = {}
    for i, text in enumerate(TEXTS):
        w, lines = words(text, lower=False), [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        expected[i] = (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"),
                       len(lines) - len(set(lines)), len(covered), len(w) < 50 or 2 * len(covered) > len(w))
    judged = by_id(quality_rules.judge(docs, "source", ["doc_id"]))
    assert {i: r[:6] for i, r in judged.items()} == expected
    assert not any(r[5] and r[6] for r in judged.values())
    assert quality_rules.judge(empty, "source", ["doc_id"]).count() == 0


def test_benchmark_passages_in_one_and_many_blocks(spark, docs, empty):
    items = spark.createDataFrame([("b", BASE[40:140]), ("a", "ONE, two!"), ("a", "one two"), (None, "..."), ("c", None)],
                                  "item_id string, text string")
    token = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def normal(text):
        return token.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for r in items.collect():
        w = normal(r["text"])
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(r["item_id"] or "")
    expected = {}
    for i, text in enumerate(TEXTS):
        w, hit, found = normal(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert any(e[4] for e in expected.values())
    for block in (decontaminate.BLOCK, 3):
        found = decontaminate.find_contamination(docs, items, block=block)
        assert by_id(decontaminate.contamination_digest(found)) == expected
    clean = {r["doc_id"] for r in decontaminate.remove_contaminated(docs, items).collect()}
    assert clean == {i for i, e in expected.items() if not e[4]}
    assert decontaminate.find_contamination(empty, items).count() == 0


def test_language_model_base_scores(docs):
    counts = Counter(w for t in TEXTS for w in [*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    table = language_model.count_tokens(docs)
    vocabulary = language_model.build_vocabulary(table, frequent=20)  # most words are looked up by the join
    weights = language_model.train(docs, vocabulary)
    got = by_id(language_model.score(docs, table, vocabulary, weights, ["doc_id"]))
    for i, text in enumerate(TEXTS):
        w = [*words(text), None]
        n, known, tokens, base, score = got[i]
        assert (n, known, tokens) == (len(w), len(w), total)
        assert math.isclose(base, sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w), rel_tol=1e-9)
        assert score < 0


def test_language_model_learns_from_the_words_before(spark):
    # made-up texts: of 40 equally common words, each is mostly followed by the same one
    rng = random.Random(3)

    def chain(n: int) -> str:
        at = [rng.randrange(40)]
        for _ in range(n):
            at.append((7 * at[-1] + 3) % 40 if rng.random() < 0.9 else rng.randrange(40))
        return " ".join(f"w{i}" for i in at)

    docs = spark.createDataFrame([(i, chain(400)) for i in range(120)], "doc_id long, text string").repartition(3)
    training, others = docs.filter("doc_id < 100"), docs.filter("doc_id >= 100")
    table = language_model.count_tokens(training).cache()
    vocabulary = language_model.build_vocabulary(table)
    weights = language_model.train(training, vocabulary)
    for used, least, most in ((weights, 0.5, 1.6), (weights * 0, -1e-4, 1e-4)):  # untrained, it is the unigram model
        for n, _, _, base, score in by_id(language_model.score(others, table, vocabulary, used, ["doc_id"])).values():
            assert least < (score - base) / n < most
    assert language_model.feature_count(10**10) > language_model.feature_count(10**8) > language_model.feature_count(0)


def test_mix_meets_its_targets(spark, empty):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 2, "big").when(F.col("id") % 10 == 1, "small").alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(400)) + 1).alias("size")).cache()
    taken = mixing.add_copies(rows, mixing.mix(rows)).withColumn("taken", F.col("copies") * F.col("size"))
    by_source = taken.groupBy("source").agg(F.sum("taken"), F.max("target"), F.max("source_size"), F.max("copies")).collect()
    assert sum(r[2] for r in by_source) == pytest.approx(1.5 * rows.agg(F.sum("size")).first()[0])
    for _, words_taken, target, size, copies in by_source:
        assert abs(words_taken - target) <= 400 and target <= 2 * size and copies <= 2
    none = empty.select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    assert mixing.add_copies(none, mixing.mix(none)).count() == 0


def test_chat_round_trip(spark):
    # made-up turns that hold control strings, escaped and bare
    turns = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|> [\\/INST]", "", None, "a\nb <", "Grüße <|im_sep|>"]
    rows = [(c, i, role, turns[(i + c) % len(turns)]) for c in range(7)
            for i, role in enumerate(["system", "user", "assistant", "user", "assistant", "user"][:6 - c % 3])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = by_id(chat.example_digests(chat.reply_examples(table)))
    for c in range(7):
        mine = [r for r in rows if r[0] == c]
        said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in mine)
        loss = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        assert got[c][:4] == (len(mine), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                              hashlib.sha256(loss.encode()).hexdigest())
    assert chat.example_digests(chat.reply_examples(table.limit(0))).count() == 0


def test_personal_data_against_plain_patterns():
    # made-up contact data
    texts = ["@x.y@z.w a@b.c@d.e", "mail me+1@a-b.example.com. 1.2.3.4 and 1.2.3.999 or 1.2.3.4.5",
             "4111 1111 1111 1111 41111111111111112 4111-1111-1111-1111-", "+1 (988) 555-2485 +12 +1234567890123456",
             "é 10.0.0.1é", "9" * 5000, "a." * 3000 + "@b.c"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for text in texts:
        expected = {(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if fits(kind, m[0])}
        assert {s[:3] for s in personal_data.find_spans(text) if s.plain} == expected
    assert personal_data.redact("IBAN GB82 WEST 1234 5698 7654 32, a@b.co") == "IBAN <IBAN>, <EMAIL>"


def test_personal_data_and_licences_keep_every_row(docs, empty):
    assert personal_data.report_spans(docs).count() == licences.find_licences(docs).count() == len(TEXTS)
    assert personal_data.report_spans(empty).count() == licences.find_licences(empty).count() == 0
    assert personal_data.redact_documents(docs).filter("text IS NULL").count() == 1


def test_licence_rules_need_their_sentences_in_order():
    grant, condition = (licences.SENTENCES[k] for k in ("mit-grant", "mit-condition"))
    wrapped = grant.replace(" software ", " software\n# ")
    assert licences.match_rules(*licences.known_sentences(f"{wrapped}\n\n{condition}")) == ["MIT"]
    assert licences.match_rules(*licences.known_sentences(f"{condition} {grant}")) == []
    assert licences.match_rules(*licences.known_sentences("x.\nLicensed under CC BY-NC 4.0.\ny")) == ["CC-BY-NC-4.0"]
    assert licences.match_rules(*licences.known_sentences("my licence is old")) == []


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", ";; ", "dnl "])
def test_each_licence_rule_matches_its_own_text(mark):
    for licence, rule in licences.RULES:
        # a file header made up for the test: a copyright line, then the notice in short lines
        paragraphs = ["Copyright 2020 Foo", *(licences.SENTENCES[name] for name in rule)]
        lines = [line for p in paragraphs for line in [*textwrap.wrap(p, 60, break_on_hyphens=False), ""]]
        for header in (lines, [lines[0], *lines[2:]]):
            text = "\n".join((mark + line).rstrip() for line in header)
            assert licences.match_rules(*licences.known_sentences(text)) == [licence], text


def test_toxicity_learns_held_out_texts(spark, empty):
    # made-up texts; "grubble" and its forms stand for insults
    rows = [(i, " ".join(f"v{(i * 31 + k * 7) % 301}" for k in range(40)) + (f" grubble{'s' * (i % 3)} v1" if i % 4 == 0 else ""),
             "en" if i % 2 else None) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, "en"), (401, "", "en")], "doc_id long, text string, lang string")
    labels = table.filter("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    scored = toxicity.add_scores(table, toxicity.train(table, labels)).filter("doc_id >= 300").collect()
    right = sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 400) for r in scored)
    assert right >= 0.95 * len(scored)
    assert all(0 <= r["toxicity"] <= 1 for r in scored)
    assert toxicity.train(table, labels.limit(0)) is None
    assert toxicity.add_scores(empty, None).count() == 0


def test_toxicity_thresholds_cover_all_labelled_texts(spark):
    # made-up texts; "grubble" stands for an insult, and one text in 40 is in the rare language
    rows = [(i, " ".join(f"v{(i * 31 + k * 7) % 301}" for k in range(9)) + (" grubble" if i % 2 else ""),
             "xx" if i // 2 % 40 == 0 else "en") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    network = toxicity.train(table, labels, max_examples=200)
    assert set(network.thresholds) == {None, "en", "xx"}
    counted = [sorted(map(tuple, toxicity.count_scores(table, labels, network, few).collect())) for few in (True, False)]
    assert counted[0] == counted[1] and sum(r[3] for r in counted[0]) == 4000


def test_toxicity_threshold_has_the_best_f1():
    scores = {-200: (50, 1), -3: (9, 2), 10: (1, 8), 70: (0, 30)}  # clean and toxic texts by range
    ranges, clean, toxic = (np.array(x) for x in (list(scores), *zip(*scores.values(), strict=True)))
    assert -2 / toxicity.RANGES <= toxicity._best_threshold(ranges, clean, toxic) <= 10 / toxicity.RANGES
    assert toxicity._best_threshold(ranges, clean * 1000, toxic) > 11 / toxicity.RANGES
