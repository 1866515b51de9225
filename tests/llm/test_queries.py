"""The queries over whole tables against plain Python versions and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from paysight.llm import queries


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_base_rules(spark, sf001, texts):
    for r in queries.quality_rules(spark, sf001).collect():
        text = texts[r["doc_id"]]["text"] or ""
        words = words_of(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_of_the_base_kinds(spark, sf001, texts):
    for r in queries.find_personal_data(spark, sf001).collect():
        text = texts[r["doc_id"]]["text"] or ""
        spans = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, valid)) in enumerate(BASE.items())
                 for m in re.finditer(pattern, text) if valid(m.group())]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in BASE] == [sum(s[3] == kind for s in spans) for kind in BASE]


def test_licence_phrases(spark, sf001, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in queries.find_licenses(spark, sf001).collect():
        text = re.sub("[A-Z]", lambda m: m.group().lower(), texts[r["doc_id"]]["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(found), ",".join(sorted({f[1] for f in found})))
        assert (r["first_word"], r["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))


def test_mix_of_sources(spark, sf001, texts):
    rows = queries.mix_sources(spark, sf001).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words_of(t["text"])) for i, t in texts.items()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        source = texts[r["doc_id"]]["source"]
        assert r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        size[source] += r["size"]
        target[source] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 and target[s] <= 3 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()), rel=1e-6)


def test_languages_and_toxicity_of_held_out_documents(spark, sf001, texts):
    def remainder(doc_id, folds):
        return zlib.crc32(str(doc_id).encode()) % folds

    found = queries.identify_languages(spark, sf001).collect()
    assert all(r["held_out"] == (remainder(r["doc_id"], 4) == 2) for r in found)
    judged = [r["lang_pred"] == texts[r["doc_id"]]["lang"] for r in found if r["held_out"] and re.search(r"[^\W\d_]", texts[r["doc_id"]]["text"] or "")]
    assert sum(judged) >= 0.97 * len(judged)

    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = queries.score_toxicity(spark, sf001).collect()
    assert all(r["held_out"] == (remainder(r["doc_id"], 5) == 0) for r in scored)
    right = [r["predicted"] == toxic[r["doc_id"]] for r in scored if r["held_out"] and r["doc_id"] in toxic]
    assert sum(right) >= 0.9 * len(right)
